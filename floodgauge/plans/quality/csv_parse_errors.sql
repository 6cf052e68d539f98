SELECT file_name, count(*) AS total_lines, count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'empty') AS empty_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'well_formed') AS well_formed_lines,
    count(*) FILTER (kind = 'well_formed' AND list_bool_or([
        trim(fields[i], ' ') NOT IN ('', 'nan', 'NaN') AND CASE i
            WHEN 18 THEN fields[i] NOT IN ('True', 'False')
            WHEN 10 THEN NOT regexp_full_match(fields[i], '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            ELSE try_cast(regexp_extract(fields[i], '^(-?\d+)(\.0)?$', 1) AS BIGINT) IS NULL END
        FOR i IN [4, 5, 7, 8, 10, 13, 14, 15, 16, 18, 22]])) AS unreadable_value_lines
FROM csv_lines GROUP BY ALL
