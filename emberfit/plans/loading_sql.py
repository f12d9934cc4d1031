"""DuckDB reference queries for ``loading``."""

from __future__ import annotations

from emberfit.sources.schemas import MOLECULAR_TABLES, TRAIN_PAIRS, Table

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_INTEGER = "[+-]?[0-9]+"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_SPLIT_LINES = f"""(
    SELECT file_name, line_no, line_text,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN line_text != '' AND regexp_full_match(line_text || ',', '(({_FIELD}),)*')
                THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)]
           END AS fields
    FROM csv_lines)"""

_DATA_LINES = f"""(
    SELECT file_name, line.line_no, [lower(name) FOR name IN head.fields] AS header,
           [CASE WHEN field NOT IN ('', 'NA', 'NaN') THEN field END FOR field IN line.fields]
               AS fields,
           coalesce(len(line.fields) <= len(head.fields), false) AS is_whole
    FROM {_SPLIT_LINES} line JOIN {_SPLIT_LINES} head USING (file_name)
    WHERE head.is_header AND NOT line.is_header AND line.line_text != '')"""


def validated_lines_sql(table: Table) -> str:
    checks, projections = ["is_whole"], []
    for name, dtype in table.fields.items():
        raw_value = f"fields[list_position(header, '{name}')]"
        value = f"try_cast({raw_value} AS {dtype})"
        projections.append(f"CASE WHEN accepted THEN {value} END AS {name}")
        if dtype == "float":
            is_valid = (
                f"regexp_full_match({raw_value}, '{_NUMBER}') AND isfinite({value})"
            )
            checks.append(f"({raw_value} IS NULL OR {is_valid})")
        elif dtype != "string":
            checks.append(
                f"regexp_full_match({raw_value}, '{_INTEGER}') AND {value} IS NOT NULL"
            )
    return f"""
        SELECT file_name, line_no, accepted, {", ".join(projections)}
        FROM (SELECT *, coalesce({" AND ".join(checks)}, false) AS accepted
              FROM {_DATA_LINES}
              WHERE ends_with(file_name, '/{table.name}.csv'))"""


VALIDATED_PAIR_LINES = validated_lines_sql(TRAIN_PAIRS)

LOAD_COUNTS = " UNION ALL ".join(f"""SELECT '{table.name}' AS table_name,
               (SELECT count(DISTINCT file_name) FROM csv_lines
                WHERE ends_with(file_name, '/{table.name}.csv')) AS file_count,
               count(*) FILTER (accepted) AS accepted_rows,
               count(*) FILTER (NOT accepted) AS rejected_rows,
               {" + ".join(f"accepted_rows - count({name})" for name in table.fields)}
                   AS null_values
        FROM ({validated_lines_sql(table)})""" for table in MOLECULAR_TABLES)

INFERRED_COLUMNS = f"""
    WITH names AS (
            SELECT file_name, unnest(range(len(fields)))::INT AS column_no,
                   unnest(fields) AS column_name
            FROM {_SPLIT_LINES}
            WHERE is_header),
         cells AS (
            SELECT file_name, unnest(range(len(fields))) AS column_no, unnest(fields) AS value
            FROM {_DATA_LINES}
            WHERE is_whole)
    SELECT file_name, names.column_no, column_name,
           CASE WHEN count(value) = 0 THEN 'double'
                WHEN bool_and(regexp_full_match(value, '{_INTEGER}'))
                     AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '{_NUMBER}')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(value) AS non_null
    FROM names LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, names.column_no, column_name"""

CANDIDATE_LINES = f"""
    WITH lines AS (
        SELECT *, list_position(header, 'target_class') AS label_at, fields[label_at] AS label_text,
               [fields[place] FOR place IN range(1, len(header) + 1)
                IF place IS DISTINCT FROM label_at] AS texts
        FROM {_DATA_LINES}
        WHERE ends_with(file_name, '/pulsar_candidates.csv') AND is_whole)
    SELECT file_name, line_no, [try_cast(text AS DOUBLE) FOR text IN texts] AS features,
           try_cast(label_text AS BIGINT) AS label
    FROM lines
    WHERE len(texts) = 8
      AND coalesce(label_text IN ('0', '1'), true)
      AND 8 = len([text FOR text IN texts
                   IF regexp_full_match(text, '{_NUMBER}')
                      AND isfinite(try_cast(text AS DOUBLE))])"""
