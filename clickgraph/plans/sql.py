"""Reference SQL (DuckDB dialect) shared by the per-query statements.

Each query module states, beside the query's code, one SQL statement computing the
same result over the stored tables registered as views under their own names.  The
tests run both and compare them.  The building blocks below are the common
definitions: valid records, cleaned edges and parsed dump lines.
"""

# Valid clickstream rows of every wiki, titles trimmed of surrounding spaces.
VALID_ROWS = r"""valid AS (
  SELECT trim(prev_page, ' ') AS prev_page, trim(curr_page, ' ') AS curr_page,
         link_type, clicks, period, lang
  FROM click_records
  WHERE clicks IS NOT NULL AND NOT isnan(clicks) AND clicks >= 0
    AND coalesce(trim(prev_page, ' '), '') <> '' AND coalesce(trim(curr_page, ' '), '') <> ''
)"""

# Cleaned rows: no external traffic, no invalid pseudo-sources, no system targets,
# no self-loops.
CLEANED_ROWS = r"""cleaned AS (
  SELECT * FROM valid
  WHERE link_type IS DISTINCT FROM 'external'
    AND prev_page NOT IN ('other-empty', 'other-internal')
    AND NOT starts_with(curr_page, 'Help:') AND NOT starts_with(curr_page, 'File:')
    AND prev_page <> curr_page
)"""

# Edge rows of the 'zh' wiki.
ZH_EDGES = r"""edges AS (
  SELECT prev_page AS src, curr_page AS dst, clicks AS weight, link_type, period
  FROM cleaned WHERE lang = 'zh'
)"""

CLEAN_EDGES_PREFIX = "WITH " + VALID_ROWS + ",\n" + CLEANED_ROWS + ",\n" + ZH_EDGES

# Every distinct dump line with its outcome and parsed fields.
PARSED_LINES = r"""distinct_lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM click_lines
),
split_lines AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, '^[ \r\n]+|[ \r\n]+$', '', 'g'), chr(9)) AS f
  FROM distinct_lines
),
typed_lines AS (
  SELECT *, len(f) AS n_fields, trim(f[4], ' ') AS count_text,
         TRY_CAST(trim(f[4], ' ') AS DOUBLE) AS count_value
  FROM split_lines
),
parsed AS (
  SELECT file_name, line_no, line,
    CASE WHEN n_fields >= 4 AND f[4] = 'count' THEN 'header'
         WHEN n_fields < 4 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(count_text, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              OR count_value IS NULL OR isnan(count_value) OR isinf(count_value) THEN 'bad_count'
         WHEN f[1] = '' OR f[2] = '' THEN 'empty_page'
         ELSE 'accepted' END AS outcome,
    f[1] AS prev_page, f[2] AS curr_page, f[3] AS link_type, count_value AS clicks,
    CAST(CAST(regexp_extract(file_name, 'clickstream-(.+?)wiki-([0-9]{4})-([0-9]{2})', 2) AS INT) * 100
       + CAST(regexp_extract(file_name, 'clickstream-(.+?)wiki-([0-9]{4})-([0-9]{2})', 3) AS INT) AS INT) AS period,
    regexp_extract(file_name, 'clickstream-(.+?)wiki-([0-9]{4})-([0-9]{2})', 1) AS lang
  FROM typed_lines
)"""

# Accepted 'zh' dump lines after validation and cleaning, one row per distinct line.
PREPARED_ZH_LINES = r"""prepared AS (
  SELECT period, trim(prev_page, ' ') AS prev_page, trim(curr_page, ' ') AS curr_page,
         link_type, clicks, file_name, line_no
  FROM parsed
  WHERE outcome = 'accepted' AND lang = 'zh'
    AND trim(prev_page, ' ') <> '' AND trim(curr_page, ' ') <> ''
    AND link_type IS DISTINCT FROM 'external'
    AND trim(prev_page, ' ') NOT IN ('other-empty', 'other-internal')
    AND NOT starts_with(trim(curr_page, ' '), 'Help:') AND NOT starts_with(trim(curr_page, ' '), 'File:')
    AND trim(prev_page, ' ') <> trim(curr_page, ' ')
)"""


def unrolled_rounds(first: str, step: str, rounds: int, name: str = "r") -> str:
    """CTEs ``r0 .. r<rounds>``: ``first`` defines r0, ``step`` maps r{prev} to r{k}.

    ``step`` is formatted with ``prev`` and ``k``.
    """
    parts = [f"{name}0 AS ({first})"]
    for k in range(1, rounds + 1):
        parts.append(f"{name}{k} AS ({step.format(prev=f'{name}{k - 1}', k=k)})")
    return ",\n".join(parts)
