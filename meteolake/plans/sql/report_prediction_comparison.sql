-- uses: rename_columns
SELECT * FROM rename_columns
