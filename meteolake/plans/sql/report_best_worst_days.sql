-- uses: select_columns
SELECT * FROM select_columns
