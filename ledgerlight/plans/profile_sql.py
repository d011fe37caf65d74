"""Reference SQL (DuckDB dialect) for the profiling jobs over the ``transactions`` view.

The per-column parts are spelled out from the declared schema of the feed.
Histogram bins are counted straight from their definition (the number of
inner edges at or below the value), independently of the job's arithmetic.
"""

from ledgerlight.operators.profile import kind_of
from ledgerlight.sources.tables import SCHEMAS

_FIELDS = SCHEMAS["transactions"].fields
_ALL = [f.name for f in _FIELDS]
_NUM = [f.name for f in _FIELDS if kind_of(f.dataType) == "numeric"]
_CAT = [f.name for f in _FIELDS if kind_of(f.dataType) == "categorical"]
_FLOAT = {"amount"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOAT else f"({c} IS NULL)"


def _v(c: str) -> str:
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


def _text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c == "created_at" else c


_OVERVIEW = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS rows, {len(_ALL)} AS columns, "
    f"count(*) FILTER (WHERE {_missing(c)}) AS missing FROM transactions"
    for i, c in enumerate(_ALL)
)

TABLE_OVERVIEW_SQL = f"SELECT column_name, position::INT AS position, rows, columns::INT AS columns, missing FROM ({_OVERVIEW})"

MISSING_REPORT_SQL = f"""
SELECT column_name, missing, printf('%.1f', 100.0 * missing / rows)::DOUBLE AS missing_pct,
       printf('%.1f', 100.0 * missing / rows)::DOUBLE > 20 AS high
FROM ({_OVERVIEW}) WHERE missing > 0
"""

QUALITY_GRADE_SQL = f"""
WITH rep AS (
  SELECT printf('%.1f', 100.0 * missing / rows)::DOUBLE AS pct FROM ({_OVERVIEW}) WHERE missing > 0),
g AS (SELECT coalesce(sum(pct), 0) / {len(_ALL)} AS m, count(*) FILTER (WHERE pct > 20) AS high FROM rep)
SELECT m AS avg_missing_pct, high::INT AS high_missing_columns,
       CASE WHEN m < 5 AND high = 0 THEN 'Excellent' WHEN m < 15 THEN 'Good' WHEN m < 30 THEN 'Fair' ELSE 'Poor' END AS grade
FROM g
"""

_NUM_LONG = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_v(c)} AS v FROM transactions" for c in _NUM)

_NUM_STATS = f"""
SELECT column_name, count(v) AS count, count(*) - count(v) AS missing,
       printf('%.4f', avg(v))::DOUBLE AS mean,
       printf('%.4f', quantile_cont(v, 0.5))::DOUBLE AS median,
       printf('%.4f', stddev_samp(v))::DOUBLE AS std,
       printf('%.4f', min(v))::DOUBLE AS min,
       printf('%.4f', max(v))::DOUBLE AS max,
       printf('%.4f', quantile_cont(v, 0.25))::DOUBLE AS q25,
       printf('%.4f', quantile_cont(v, 0.75))::DOUBLE AS q75
FROM ({_NUM_LONG}) GROUP BY 1
"""

NUMERIC_PROFILE_SQL = _NUM_STATS

_POSITIONS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1} AS position" for i, c in enumerate(_ALL))

SKEWED_COLUMNS_SQL = f"""
SELECT s.column_name, p.position::INT AS position, printf('%.2f', abs(mean - median) / std)::DOUBLE AS skew_ratio
FROM ({_NUM_STATS}) s JOIN ({_POSITIONS}) p USING (column_name)
WHERE std > 0 AND abs(mean - median) / std > 0.5
"""

CATEGORICAL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS missing, count(DISTINCT {c}) AS unique "
    f"FROM transactions"
    for c in _CAT
)

_CAT_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_text(c)} AS value, count(*) AS count FROM transactions WHERE {c} IS NOT NULL GROUP BY 2"
    for c in _CAT
)

TOP_VALUES_SQL = f"""
SELECT column_name, rank::INT AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM ({_CAT_COUNTS}))
WHERE rank <= 5
"""

VALUE_COUNTS_SQL = """
SELECT value, count, (row_number() OVER (ORDER BY count DESC, value))::INT AS rank FROM (
  SELECT merchant_category AS value, count(*) AS count FROM transactions
  WHERE merchant_category IS NOT NULL GROUP BY 1)
"""


def _pair(i: int, j: int, a: str, b: str) -> str:
    """r of one pair on complete rows: values shifted by the column minimum, then centred (exact-friendly)."""
    r = "1.0" if a == b else "sum((x - mx) * (y - my)) / sqrt(sum((x - mx) * (x - mx)) * sum((y - my) * (y - my)))"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS pa, {j} AS pb, "
        f"CASE WHEN count(*) >= 2 AND sum((x - mx) * (x - mx)) > 0 AND sum((y - my) * (y - my)) > 0 THEN {r} END AS r "
        f"FROM (SELECT x, y, avg(x) OVER () AS mx, avg(y) OVER () AS my FROM ("
        f"SELECT {_v(a)} - (SELECT min({_v(a)}) FROM transactions) AS x, "
        f"{_v(b)} - (SELECT min({_v(b)}) FROM transactions) AS y FROM transactions) "
        f"WHERE x IS NOT NULL AND y IS NOT NULL)"
    )


_PAIRS = " UNION ALL ".join(_pair(i, j, a, b) for i, a in enumerate(_NUM) for j, b in enumerate(_NUM))

CORRELATION_MATRIX_SQL = f"SELECT col_a, col_b, r AS correlation FROM ({_PAIRS})"

TOP_CORRELATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY abs(c) DESC NULLS LAST, pa, pb))::INT AS rank, col_a, col_b, c AS correlation
FROM (SELECT col_a, col_b, pa, pb, printf('%.4f', r)::DOUBLE AS c FROM ({_PAIRS}) WHERE pa < pb)
ORDER BY rank LIMIT 10
"""

STRONG_CORRELATIONS_SQL = f"SELECT * FROM ({TOP_CORRELATIONS_SQL}) WHERE abs(correlation) > 0.5"

HISTOGRAM_SQL = """
WITH vals AS (SELECT amount AS x FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals HAVING count(*) > 0),
bins AS (SELECT unnest(range(20)) AS bin),
edges AS (SELECT bin, lo + bin * (hi - lo) / 20 AS e FROM bins JOIN rng ON true WHERE bin > 0),
placed AS (SELECT (SELECT count(*) FROM edges WHERE e <= x) AS bin FROM vals)
SELECT bins.bin::INT AS bin, lo + bins.bin * (hi - lo) / 20 AS bin_start, lo + (bins.bin + 1) * (hi - lo) / 20 AS bin_end,
       (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS count
FROM bins JOIN rng ON true
"""

COLUMN_KINDS_SQL = """
SELECT column_name, ordinal_position::INT AS position,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'REAL', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type IN ('VARCHAR', 'DATE') OR data_type LIKE 'TIMESTAMP%' THEN 'categorical'
            ELSE 'other' END AS kind
FROM information_schema.columns WHERE table_name = 'transactions'
"""

PROFILE_DIGEST_SQL = f"""
WITH flags AS (
  SELECT (SELECT count(*) FROM ({MISSING_REPORT_SQL}) WHERE high) > 0 AS h,
         (SELECT count(*) FROM ({SKEWED_COLUMNS_SQL})) > 0 AS s,
         (SELECT count(*) FROM ({STRONG_CORRELATIONS_SQL})) > 0 AS c),
first_strong AS (SELECT col_a, col_b, correlation FROM ({STRONG_CORRELATIONS_SQL}) ORDER BY rank LIMIT 1)
SELECT (SELECT count(*) FROM transactions) AS rows, {len(_ALL)}::INT AS columns,
       (SELECT grade FROM ({QUALITY_GRADE_SQL})) AS grade,
       CASE WHEN NOT (h OR s OR c) THEN ['clean']
            ELSE list_slice(list_filter([CASE WHEN h THEN 'high_missing' END, CASE WHEN s THEN 'skewed' END,
                                         CASE WHEN c THEN 'correlation' END], lambda x: x IS NOT NULL), 1, 2) END AS findings,
       (SELECT col_a FROM first_strong) AS col_a, (SELECT col_b FROM first_strong) AS col_b,
       (SELECT correlation FROM first_strong) AS correlation
FROM flags
"""
