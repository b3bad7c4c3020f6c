-- uses: parsed_lines
SELECT * EXCLUDE (line) FROM parsed_lines
