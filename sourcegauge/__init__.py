"""Measure Python source code across many Git repositories with Spark.

Given URLs of repositories (from a message queue or an uploaded list) and
fetched snapshots of their files, the jobs produce one record per repository:
lines of code, imported libraries, loop nesting factor, duplicated-line
percentage, average parameters per function and average assignments per line,
plus corpus-wide analyses built on the same line table.
"""
