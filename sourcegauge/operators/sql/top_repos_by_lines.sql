-- blocks: snapshot, line_model
SELECT row_number() OVER (ORDER BY numberOfLines DESC, repository_url)::INTEGER AS rank, repository_url, numberOfLines,
  nestingFactor, codeDuplication, averageParameters, averageVariables
FROM report ORDER BY numberOfLines DESC, repository_url LIMIT 100
