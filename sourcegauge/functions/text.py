"""Per-line column expressions.

All are native Spark expressions (JVM-side, inside whole-stage codegen).
Character-set trims are used instead of regular expressions wherever they say
the same thing; the remaining patterns are Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code points up to U+0020: controls, tab, form feed and space.
LOW_SET = "".join(chr(c) for c in range(0x21))

# Assignment-like pattern: a word, one non-word character, '=', non-word
# characters, a word; Unicode classes. The look-behind only skips start
# positions inside a word, which can never begin a leftmost match, and the
# possessive run cannot give characters back; both keep the matches identical
# to the plain pattern while making long words linear instead of quadratic.
ASSIGNMENT_PATTERN = r"(?U)(?<!\w)\w++\W=\W+\w+"

# The prefixes that decide line kinds.
FENCE = '"""'
COMMENT = "#"
DEF = "def"
LOOP = "for"
IMPORT_PREFIXES = ("import", "from")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content) -> Column:
    """Bytes as UTF-8 text; each maximal invalid subpart becomes U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def is_valid_utf8(content) -> Column:
    return F.is_valid_utf8(_col(content).cast("string"))


def split_physical_lines(text) -> Column:
    """Array of physical lines: split at CR LF, CR or LF; a final terminator adds no line."""
    parts = F.split(_col(text), "\r\n|\r|\n", -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def stripped(line) -> Column:
    """The line without leading characters up to U+0020."""
    return F.ltrim(_col(line), F.lit(LOW_SET))


def indent(line) -> Column:
    """Number of leading characters up to U+0020; a tab counts as one."""
    return (F.length(_col(line)) - F.length(stripped(line))).cast("int")


def trimmed(line) -> Column:
    """The line without leading and trailing characters up to U+0020."""
    return F.btrim(_col(line), F.lit(LOW_SET))


def is_blank(line) -> Column:
    return trimmed(line) == F.lit("")


def is_fence(line) -> Column:
    return _col(line).startswith(FENCE)


def is_comment(line) -> Column:
    return _col(line).startswith(COMMENT)


def is_def_line(line) -> Column:
    return _col(line).startswith(DEF)


def starts_import(trimmed_text) -> Column:
    t = _col(trimmed_text)
    return t.startswith(IMPORT_PREFIXES[0]) | t.startswith(IMPORT_PREFIXES[1])


def starts_loop(trimmed_text) -> Column:
    return _col(trimmed_text).startswith(LOOP)


def import_pieces(line) -> Column:
    """The raw line split at single spaces, trailing empty pieces dropped."""
    return F.split(F.rtrim(_col(line), F.lit(" ")), " ", -1)


def import_token(line) -> Column:
    """Second space-separated piece of the raw line, if it holds a visible character."""
    second = F.get(import_pieces(line), 1)
    return F.when(F.btrim(second, F.lit(LOW_SET)) != F.lit(""), second)


def import_malformed(line) -> Column:
    """True when the raw line has fewer than two space-separated pieces."""
    return F.size(import_pieces(line)) < 2


def param_count(line) -> Column:
    """Comma-separated pieces between the first '(' and the next ')'; null for no sample.

    Trailing empty pieces are dropped, so ``a,b,`` is 2 and a lone ``,`` is 0.
    """
    inner = F.regexp_extract(_col(line), r"^[^(]*\(([^)]*)\)", 1)
    body = F.rtrim(inner, F.lit(","))
    return (
        F.when(inner == F.lit(""), F.lit(None).cast("int"))
        .when(body == F.lit(""), F.lit(0))
        .otherwise(F.size(F.split(body, ",", -1)))
        .cast("int")
    )


def assignment_count(line) -> Column:
    """Non-overlapping matches of the assignment pattern; 0 without an '='."""
    c = _col(line)
    return F.when(c.contains("="), F.regexp_count(c, F.lit(ASSIGNMENT_PATTERN))).otherwise(F.lit(0)).cast("int")


def repo_key(url) -> Column:
    """Last non-empty '/'-separated segment of a URL; empty when it is only slashes."""
    return F.substring_index(F.rtrim(_col(url), F.lit("/")), "/", -1)


def repo_address(url) -> Column:
    """``host, path`` of a repository URL ``scheme://host/path`` or ``user@host:path``; null for other forms.

    The host is in lower case and keeps its port. Characters up to U+0020 around the URL are ignored.
    """
    u = F.btrim(_col(url), F.lit(LOW_SET))
    web, scp = r"(?s)^[A-Za-z0-9+]+://(?:[^/]*@)?([^/]*)/(.*)", r"(?s)^[^/@]+@([^/:]*):(.*)"
    form = F.when(u.rlike(web), F.lit(web)).when(u.rlike(scp), F.lit(scp))
    part = lambda i: F.when(u.rlike(web), F.regexp_extract(u, web, i)).otherwise(F.regexp_extract(u, scp, i))
    return F.when(form.isNotNull(), F.struct(F.lower(part(1)).alias("host"), part(2).alias("path")))


def repo_place(url) -> Column:
    """``host, owner, name`` of a repository URL; null if its form is unknown or one of them is empty.

    The name loses one final ``.git``; the owner is all that stands before it, joined by slashes.
    """
    address = repo_address(url)
    parts = F.filter(F.split(address["path"], "/"), lambda part: part != F.lit(""))
    name = F.regexp_replace(F.element_at(parts, -1), r"\.git\z", "")
    owner = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    whole = (F.size(parts) > 1) & (address["host"] != F.lit(""))
    place = F.struct(address["host"].alias("host"), owner.alias("owner"), name.alias("name"))
    return F.when(whole, F.when(name != F.lit(""), place))


def file_extension(path) -> Column:
    """Lower-cased text after the last dot of the file name; '' when the name has none
    or its only dot leads the name."""
    name = F.substring_index(_col(path), "/", -1)
    ext = F.substring_index(name, ".", -1)
    has_ext = F.instr(F.substring(name, 2, 1 << 30), ".") > 0
    return F.when(has_ext, F.lower(ext)).otherwise(F.lit(""))
