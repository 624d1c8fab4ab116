-- uses: judged_readings
SELECT * FROM judged_readings WHERE reasons <> ''
