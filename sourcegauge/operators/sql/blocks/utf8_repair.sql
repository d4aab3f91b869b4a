-- UTF-8 text of the BLOB {col}: complete sequences are protected as \XHH, each
-- remaining maximal invalid subpart becomes EF BF BD (U+FFFD), then it is decoded.
decode(regexp_replace(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        {col}::VARCHAR,
        '\\x(C[2-9A-F]|D[0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2', 'g'),
        '\\x(E0)\\x([AB][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3', 'g'),
        '\\x(E[1-9A-C])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3', 'g'),
        '\\x(ED)\\x([89][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3', 'g'),
        '\\x(E[EF])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3', 'g'),
        '\\x(F0)\\x([9AB][0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3\\X\4', 'g'),
        '\\x(F[1-3])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3\\X\4', 'g'),
        '\\x(F4)\\x(8[0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])', '\\X\1\\X\2\\X\3\\X\4', 'g'),
      '\\xE0\\x[AB][0-9A-F]|\\xE[1-9A-CEF]\\x[89AB][0-9A-F]|\\xED\\x[89][0-9A-F]|\\xF0\\x[9AB][0-9A-F](\\x[89AB][0-9A-F])?|\\xF[1-3]\\x[89AB][0-9A-F](\\x[89AB][0-9A-F])?|\\xF4\\x8[0-9A-F](\\x[89AB][0-9A-F])?|\\x[89A-F][0-9A-F]',
      '\\xEF\\xBF\\xBD', 'g'),
    '\\X', '\\x', 'g')::BLOB)
