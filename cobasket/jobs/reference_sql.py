"""DuckDB SQL that states what the jobs return, used as an independent check.

The queries run over views named after the tables.  Frequent sets are found
by a recursive query that grows each frequent set by one larger item and
counts straight from each basket's item list, so it shares no logic with the
bitmap counting of the Spark jobs.  Cutoffs are cast to DOUBLE, since DuckDB
reads a literal such as 0.1 as a decimal.
"""

from __future__ import annotations

RATINGS_TX = "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM title_ratings"

# Rating lines of block records: the body split at newlines, empty lines
# dropped, the first line the 'T:' header.
BLOCK_LINES = r"""
blk AS (
  SELECT block_id, source_file,
         list_filter(string_split(body, chr(10)), lambda x: trim(regexp_replace(x, '\r$', '')) <> '') AS ls
  FROM title_blocks),
blines AS (
  SELECT block_id, source_file,
         CAST(regexp_extract(trim(regexp_replace(ls[1], '\r$', '')), '^([0-9]+):$', 1) AS BIGINT) AS title_id,
         trim(regexp_replace(unnest(ls[2:]), '\r$', '')) AS line
  FROM blk WHERE len(ls) >= 2),
block_rows AS (
  SELECT block_id, source_file, title_id,
         CAST(trim(split_part(line, ',', 1)) AS BIGINT) AS viewer_id,
         CASE WHEN len(string_split(line, ',')) = 3
                   AND regexp_full_match(trim(split_part(line, ',', 2)), '-?[0-9]{1,9}')
              THEN CAST(trim(split_part(line, ',', 2)) AS INTEGER) END AS rating,
         CASE WHEN len(string_split(line, ',')) >= 2
                   AND regexp_full_match(trim(string_split(line, ',')[-1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(string_split(line, ',')[-1]) AS DATE) END AS rated_on
  FROM blines)"""

# Rating lines of the raw download, each with the title of the nearest
# header at or above it in its file.
RAW_LINES = r"""
rl AS (
  SELECT source_file, line_no, value, trim(regexp_replace(value, '\r$', '')) AS line FROM rating_lines),
rh AS (
  SELECT *, regexp_full_match(line, '[0-9]+:') AS is_header,
         last_value(CASE WHEN regexp_full_match(line, '[0-9]+:')
                         THEN CAST(rtrim(line, ':') AS BIGINT) END IGNORE NULLS)
           OVER (PARTITION BY source_file ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS title_id,
         last_value(CASE WHEN regexp_full_match(line, '[0-9]+:') THEN line_no END IGNORE NULLS)
           OVER (PARTITION BY source_file ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_line_no
  FROM rl),
raw_rows AS (
  SELECT source_file, line_no, title_id, header_line_no,
         CAST(trim(split_part(line, ',', 1)) AS BIGINT) AS viewer_id,
         CASE WHEN len(string_split(line, ',')) = 3
                   AND regexp_full_match(trim(split_part(line, ',', 2)), '-?[0-9]{1,9}')
              THEN CAST(trim(split_part(line, ',', 2)) AS INTEGER) END AS rating,
         CASE WHEN len(string_split(line, ',')) >= 2
                   AND regexp_full_match(trim(string_split(line, ',')[-1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(string_split(line, ',')[-1]) AS DATE) END AS rated_on
  FROM rh WHERE NOT is_header AND line <> '')"""


def frequent_sets(tx: str, cutoff: str, max_size: int | None = None, pre: str = "") -> str:
    """CTEs ``tx``, ``n``, ``bk`` and ``lvl(g, itemset, k, c)``.

    ``tx`` yields ``(g, b, i)``: a group, a basket and an item.  ``cutoff``
    is a SQL expression over the group ``g`` (a constant for one group).
    """
    size_cap = "" if max_size is None else f" AND l.k < {max_size}"
    return f"""WITH RECURSIVE {pre}
tx AS (SELECT DISTINCT g, b, i FROM ({tx}) WHERE b IS NOT NULL AND i IS NOT NULL AND g IS NOT NULL),
n AS (SELECT g, count(DISTINCT b) AS n FROM tx GROUP BY g),
bk AS (SELECT g, b, list(i ORDER BY i) AS items FROM tx GROUP BY g, b),
lvl(g, itemset, k, c) AS (
  SELECT tx.g, [i], 1, count(*) FROM tx JOIN n ON tx.g = n.g GROUP BY tx.g, i, n.n
  HAVING CAST(count(*) AS DOUBLE) / n.n > CAST({cutoff.replace('g', 'tx.g')} AS DOUBLE)
  UNION ALL
  SELECT l.g, list_append(l.itemset, x), any_value(l.k) + 1, count(*)
  FROM lvl l JOIN bk ON bk.g = l.g AND list_has_all(bk.items, l.itemset), unnest(bk.items) AS u(x)
  WHERE x > l.itemset[-1]{size_cap}
  GROUP BY l.g, list_append(l.itemset, x)
  HAVING CAST(count(*) AS DOUBLE) / (SELECT n.n FROM n WHERE n.g = l.g) > CAST({cutoff.replace('g', 'l.g')} AS DOUBLE)
)"""


def itemset_rows(tx: str, cutoff: str, max_size: int | None = None, pre: str = "") -> str:
    return frequent_sets(tx, cutoff, max_size, pre) + """
SELECT itemset, CAST(k AS INTEGER) AS k, CAST(c AS BIGINT) AS support_count,
       CAST(c AS DOUBLE) / n.n AS support
FROM lvl JOIN n ON lvl.g = n.g"""


def rule_rows(tx: str, cutoff: str, pre: str = "") -> str:
    return frequent_sets(tx, cutoff, None, pre) + """,
sup AS (SELECT lvl.g, itemset, k, CAST(c AS DOUBLE) / n.n AS support FROM lvl JOIN n ON lvl.g = n.g),
r AS (SELECT g, itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2)
SELECT r.antecedent, r.consequent, CAST(r.k AS INTEGER) AS k, r.support, r.support / a.support AS confidence
FROM r JOIN sup a ON a.g = r.g AND a.itemset = r.antecedent"""


TITLE_ITEMSETS = itemset_rows(RATINGS_TX, "0.1")
TITLE_RULES = rule_rows(RATINGS_TX, "0.1")
TRAINING_ITEMSETS = itemset_rows(
    "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM title_ratings WHERE source_file <> 'holdout.txt'", "0.05"
)
SMALL_ITEMSETS = itemset_rows(RATINGS_TX, "0.01", max_size=3)
LIKED_ITEMSETS = itemset_rows(
    "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM title_ratings WHERE rating IN (4, 5)", "0.05"
)
CAPPED_ITEMSETS = itemset_rows(
    "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM title_ratings WHERE title_id <= 10000 AND viewer_id < 20000",
    "0.1",
)
YEARLY_ITEMSETS = frequent_sets(
    "SELECT CAST(year(rated_on) AS INTEGER) AS g, viewer_id AS b, title_id AS i FROM title_ratings "
    "WHERE rated_on IS NOT NULL",
    "0.1",
) + """
SELECT lvl.g AS year, itemset, CAST(k AS INTEGER) AS k, CAST(c AS BIGINT) AS support_count,
       CAST(c AS DOUBLE) / n.n AS support
FROM lvl JOIN n ON lvl.g = n.g"""

# The cap sweep settings as groups 1 to 4: (viewer cap, cutoff).
CAP_SWEEP = frequent_sets(
    """SELECT s.g, r.viewer_id AS b, r.title_id AS i
       FROM title_ratings r JOIN (VALUES (1, 10000, 0.15), (2, 20000, 0.15), (3, 20000, 0.1), (4, 40000, 0.1))
         AS s(g, cap, cutoff) ON r.viewer_id < s.cap
       WHERE r.title_id <= 10000""",
    "CASE g WHEN 1 THEN 0.15 WHEN 2 THEN 0.15 ELSE 0.1 END",
) + """
SELECT CAST(CASE lvl.g WHEN 1 THEN 10000 WHEN 2 THEN 20000 WHEN 3 THEN 20000 ELSE 40000 END AS BIGINT) AS viewer_cap,
       CAST(CASE lvl.g WHEN 1 THEN 0.15 WHEN 2 THEN 0.15 ELSE 0.1 END AS DOUBLE) AS cutoff,
       CAST(any_value(n.n) AS BIGINT) AS n_baskets, CAST(k AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS n_frequent
FROM lvl JOIN n ON lvl.g = n.g
GROUP BY lvl.g, k"""

ORDER_TYPES_TX = """SELECT 0 AS g, l_orderkey AS b, p_type AS i
  FROM lineitem JOIN part ON l_partkey = p_partkey"""
ORDER_TYPE_ITEMSETS = itemset_rows(ORDER_TYPES_TX, "0.1")
ORDER_TYPE_RULES = rule_rows(ORDER_TYPES_TX, "0.1")
ORDER_BRAND_ITEMSETS = itemset_rows(
    "SELECT 0 AS g, l_orderkey AS b, p_brand AS i FROM lineitem JOIN part ON l_partkey = p_partkey", "0.003"
)
CUSTOMER_BRAND_ITEMSETS = itemset_rows(
    """SELECT 0 AS g, o_custkey AS b, p_brand AS i
       FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey""",
    "0.6",
)
CUSTOMER_PART_ITEMSETS = itemset_rows(
    "SELECT 0 AS g, o_custkey AS b, l_partkey AS i FROM lineitem JOIN orders ON l_orderkey = o_orderkey", "0.025"
)

BLOCK_TX = "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM block_rows"
BLOCK_ITEMSETS = itemset_rows(BLOCK_TX, "0.1", pre=BLOCK_LINES + ",")
BLOCK_RULES = rule_rows(BLOCK_TX, "0.1", pre=BLOCK_LINES + ",")
RAW_ITEMSETS = itemset_rows("SELECT 0 AS g, viewer_id AS b, title_id AS i FROM raw_rows", "0.1", pre=RAW_LINES + ",")
ALL_FILES_ITEMSETS = itemset_rows(
    "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM block_rows "
    "UNION ALL SELECT 0, viewer_id, title_id FROM raw_rows",
    "0.1",
    pre=BLOCK_LINES + "," + RAW_LINES + ",",
)

BLOCK_RATINGS = "WITH " + BLOCK_LINES + """
SELECT title_id, viewer_id, rating, rated_on, block_id FROM block_rows"""

RAW_RATINGS = "WITH " + RAW_LINES + """
SELECT source_file, line_no, title_id, viewer_id, rating, rated_on FROM raw_rows"""

HOLDOUT_LINES = "WITH " + RAW_LINES + """
SELECT source_file, line_no, title_id, viewer_id, rated_on AS asked_on FROM raw_rows
WHERE starts_with(source_file, 'qualifying')"""

ALL_RATING_ROWS = "WITH " + BLOCK_LINES + "," + RAW_LINES + """
SELECT 'blocks' AS layout, source_file, title_id, viewer_id, rating, rated_on FROM block_rows
UNION ALL
SELECT 'raw', source_file, title_id, viewer_id, rating, rated_on FROM raw_rows"""

RAW_BLOCKS = "WITH " + RAW_LINES + """
SELECT source_file, header_line_no, any_value(title_id) FILTER (WHERE line_no = header_line_no) AS title_id,
       CAST(count(*) - 1 AS BIGINT) AS n_lines,
       string_agg(value, chr(10) ORDER BY line_no) AS block
FROM rh WHERE header_line_no IS NOT NULL
GROUP BY source_file, header_line_no"""

LINE_PROBLEMS = "WITH " + RAW_LINES + r""",
f AS (SELECT source_file, line_no, value, line, is_header, title_id, string_split(line, ',') AS fs FROM rh),
c AS (SELECT *,
        regexp_full_match(fs[1], '[0-9]+') AS first_ok,
        (len(fs) IN (2, 3)) AND regexp_full_match(fs[1], '[0-9]+')
          AND regexp_full_match(fs[-1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(fs[-1] AS DATE) IS NOT NULL
          AND (len(fs) = 2 OR regexp_full_match(fs[2], '[1-5]')) AS rating_ok
      FROM f)
SELECT source_file, line_no, value,
       CASE WHEN rating_ok AND title_id IS NULL THEN 'before_header'
            WHEN NOT first_ok THEN 'bad_id' ELSE 'bad_fields' END AS reason
FROM c
WHERE NOT (line = '' OR is_header) AND NOT (rating_ok AND title_id IS NOT NULL)"""

VIEWER_COUNT = "SELECT CAST(count(DISTINCT viewer_id) AS BIGINT) AS n_baskets FROM title_ratings"

RATINGS_TITLE_CAPPED = "SELECT * FROM title_ratings WHERE title_id <= 10000"
RATINGS_VIEWER_CAPPED = "SELECT * FROM title_ratings WHERE viewer_id < 20000"

TITLE_SUPPORT = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL),
n AS (SELECT count(DISTINCT viewer_id) AS n FROM tx)
SELECT title_id, CAST(count(*) AS BIGINT) AS support_count, CAST(count(*) AS DOUBLE) / any_value(n.n) AS support
FROM tx, n GROUP BY title_id"""

FREQUENT_TITLES = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL),
n AS (SELECT count(DISTINCT viewer_id) AS n FROM tx),
s AS (SELECT title_id, CAST(count(*) AS BIGINT) AS support_count, CAST(count(*) AS DOUBLE) / any_value(n.n) AS support
      FROM tx, n GROUP BY title_id)
SELECT * FROM s WHERE support > CAST(0.15 AS DOUBLE)"""

BLOCK_TITLE_SUPPORT = """WITH r AS (SELECT * FROM title_ratings WHERE viewer_id IS NOT NULL),
n AS (SELECT count(DISTINCT viewer_id) AS n FROM r)
SELECT title_id, block_id, CAST(count(*) AS BIGINT) AS line_count, CAST(count(*) AS DOUBLE) / any_value(n.n) AS support
FROM r, n GROUP BY title_id, block_id"""

_FREQUENT_TITLE_CTE = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL),
n AS (SELECT count(DISTINCT viewer_id) AS n FROM tx),
ft AS (SELECT title_id, count(*) AS c FROM tx GROUP BY title_id
       HAVING CAST(count(*) AS DOUBLE) / (SELECT n FROM n) > CAST(0.1 AS DOUBLE)),
fb AS (SELECT viewer_id AS basket_id, list(title_id ORDER BY title_id) AS items
       FROM tx WHERE title_id IN (SELECT title_id FROM ft) GROUP BY viewer_id),
pairs AS (SELECT [a.title_id, b.title_id] AS itemset FROM ft a JOIN ft b ON a.title_id < b.title_id)"""

FREQUENT_TITLE_RATINGS = _FREQUENT_TITLE_CTE + """
SELECT * FROM title_ratings WHERE viewer_id IS NOT NULL AND title_id IN (SELECT title_id FROM ft)"""

VIEWER_BASKETS = _FREQUENT_TITLE_CTE + """
SELECT basket_id, items FROM fb"""

BASKETS_WITH_PAIRS = _FREQUENT_TITLE_CTE + """
SELECT basket_id, items FROM fb WHERE len(items) >= 2"""

BASKET_PAIR_MATCHES = _FREQUENT_TITLE_CTE + """
SELECT fb.basket_id, pairs.itemset FROM fb JOIN pairs ON list_has_all(fb.items, pairs.itemset)"""

PAIR_SUPPORT = _FREQUENT_TITLE_CTE + """
SELECT pairs.itemset, CAST(count(*) AS BIGINT) AS support_count,
       CAST(count(*) AS DOUBLE) / any_value(n.n) AS support,
       CAST(count(*) AS DOUBLE) / any_value(n.n) > CAST(0.1 AS DOUBLE) AS frequent
FROM fb JOIN pairs ON list_has_all(fb.items, pairs.itemset), n
GROUP BY pairs.itemset"""

SHARED_BASKETS = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL),
b AS (SELECT viewer_id, list(title_id ORDER BY title_id) AS items FROM tx GROUP BY viewer_id)
SELECT items, CAST(len(items) AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS n_viewers FROM b GROUP BY items"""

ALL_VIEWER_BASKETS = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL)
SELECT viewer_id AS basket_id, list(title_id ORDER BY title_id) AS items FROM tx GROUP BY viewer_id"""

BASKET_LINES = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL)
SELECT viewer_id, CAST(viewer_id AS VARCHAR) || chr(9) || string_agg(CAST(title_id AS VARCHAR), ',' ORDER BY title_id) AS line
FROM tx GROUP BY viewer_id"""

TITLE_VIEWER_COUNTS = """SELECT title_id, CAST(count(DISTINCT viewer_id) AS BIGINT) AS viewer_count
FROM title_ratings WHERE viewer_id IS NOT NULL GROUP BY title_id"""

# Sets of an earlier run's itemset files.
LEVEL_SETS = r"""
ll AS (SELECT line_id, level, file_name, value FROM level_lines WHERE trim(value) <> ''),
ls AS (SELECT line_id, level, file_name,
              list_sort(list_distinct(list_transform(
                list_filter(string_split(split_part(value, chr(9), 1), ','), lambda x: trim(x) <> ''),
                lambda x: CAST(trim(x) AS BIGINT)))) AS itemset,
              CASE WHEN contains(value, chr(9)) THEN CAST(trim(split_part(value, chr(9), 2)) AS DOUBLE) END AS support
       FROM ll),
sets AS (SELECT itemset, CAST(len(itemset) AS INTEGER) AS k, max(support) AS support FROM ls GROUP BY itemset)"""

LEVEL_ITEMSETS = "WITH " + LEVEL_SETS + """
SELECT line_id, level, file_name, itemset, CAST(len(itemset) AS INTEGER) AS k, support FROM ls"""

LEVEL_COUNTS = "WITH " + LEVEL_SETS + """
SELECT level, CAST(count(DISTINCT itemset) AS BIGINT) AS n_itemsets,
       CAST(CASE WHEN level >= 2 THEN count(DISTINCT itemset) * level ELSE 0 END AS BIGINT) AS n_rules,
       min(support) AS min_support, max(support) AS max_support
FROM ls GROUP BY level"""

_LEVEL_UNIONS = "WITH " + LEVEL_SETS + """,
u AS (SELECT list_sort(list_distinct(list_concat(a.itemset, b.itemset))) AS itemset, a.k AS base
      FROM sets a JOIN sets b ON a.k = b.k AND a.itemset < b.itemset)"""

LEVEL_CANDIDATES = _LEVEL_UNIONS + """
SELECT DISTINCT itemset, CAST(len(itemset) AS INTEGER) AS k FROM u WHERE len(itemset) = base + 1"""

LEVEL_CANDIDATES_PRUNED = _LEVEL_UNIONS + """,
c AS (SELECT DISTINCT itemset FROM u WHERE len(itemset) = base + 1)
SELECT itemset, CAST(len(itemset) AS INTEGER) AS k FROM c
WHERE (SELECT count(*) FROM unnest(c.itemset) AS t(x)
       WHERE list_filter(c.itemset, lambda y: y <> x) IN (SELECT itemset FROM sets)) = len(itemset)"""

LEVEL_RULES = "WITH " + LEVEL_SETS + """,
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sets, unnest(itemset) AS u(t) WHERE k >= 2)
SELECT r.antecedent, r.consequent, r.k, r.support, r.support / a.support AS confidence
FROM r JOIN sets a ON a.itemset = r.antecedent"""

LEVEL_RULE_LINES = "WITH " + LEVEL_SETS + """,
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sets, unnest(itemset) AS u(t) WHERE k >= 2)
SELECT r.k, '[' || array_to_string(r.antecedent, ', ') || '] -> ' || CAST(r.consequent AS VARCHAR)
            || chr(9) || CAST(r.support / a.support AS VARCHAR) AS line
FROM r JOIN sets a ON a.itemset = r.antecedent"""

LEVEL_SET_SUPPORT = "WITH " + LEVEL_SETS + """,
tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL),
n AS (SELECT count(DISTINCT viewer_id) AS n FROM tx),
b AS (SELECT viewer_id, list(title_id) AS items FROM tx GROUP BY viewer_id)
SELECT sets.itemset, sets.k, CAST(count(*) AS BIGINT) AS support_count, CAST(count(*) AS DOUBLE) / any_value(n.n) AS support
FROM sets JOIN b ON list_has_all(b.items, sets.itemset), n
GROUP BY sets.itemset, sets.k"""

ITEMSET_LINES = frequent_sets(RATINGS_TX, "0.1") + """
SELECT CAST(k AS INTEGER) AS k, array_to_string(itemset, ',') || chr(9) || CAST(CAST(c AS DOUBLE) / n.n AS VARCHAR) AS line
FROM lvl JOIN n ON lvl.g = n.g"""

RULE_LINES = frequent_sets(RATINGS_TX, "0.1") + """,
sup AS (SELECT itemset, k, CAST(c AS DOUBLE) / n.n AS support FROM lvl JOIN n ON lvl.g = n.g),
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2)
SELECT CAST(r.k AS INTEGER) AS k, '[' || array_to_string(r.antecedent, ', ') || '] -> ' || CAST(r.consequent AS VARCHAR)
            || chr(9) || CAST(r.support / a.support AS VARCHAR) AS line
FROM r JOIN sup a ON a.itemset = r.antecedent"""

NAMED_RULES = frequent_sets(RATINGS_TX, "0.1") + """,
sup AS (SELECT itemset, k, CAST(c AS DOUBLE) / n.n AS support FROM lvl JOIN n ON lvl.g = n.g),
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2),
rules AS (SELECT r.antecedent, r.consequent, r.support / a.support AS confidence
          FROM r JOIN sup a ON a.itemset = r.antecedent),
ra AS (SELECT antecedent, consequent, confidence, unnest(antecedent) AS x,
              generate_subscripts(antecedent, 1) AS pos FROM rules),
named AS (SELECT antecedent, consequent, any_value(confidence) AS confidence,
                 list(name ORDER BY pos) AS antecedent_names
          FROM ra LEFT JOIN titles ON titles.title_id = ra.x GROUP BY antecedent, consequent)
SELECT antecedent, consequent, antecedent_names, t.name AS consequent_name, confidence
FROM named LEFT JOIN titles t ON t.title_id = named.consequent"""

RECOMMENDATIONS = frequent_sets(RATINGS_TX, "0.1") + """,
sup AS (SELECT itemset, k, CAST(c AS DOUBLE) / n.n AS support FROM lvl JOIN n ON lvl.g = n.g),
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2),
rules AS (SELECT r.antecedent, r.consequent, r.support / a.support AS confidence
          FROM r JOIN sup a ON a.itemset = r.antecedent),
vb AS (SELECT b AS viewer_id, list(i) AS items FROM tx GROUP BY b),
fired AS (SELECT viewer_id, consequent AS title_id, max(confidence) AS score
          FROM vb JOIN rules ON list_has_all(vb.items, rules.antecedent) AND NOT list_contains(vb.items, rules.consequent)
          GROUP BY viewer_id, consequent),
ranked AS (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY score DESC, title_id) AS rank FROM fired)
SELECT viewer_id, title_id, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3"""

HOLDOUT_HITS = frequent_sets(
    "SELECT 0 AS g, viewer_id AS b, title_id AS i FROM title_ratings WHERE source_file <> 'holdout.txt'", "0.1"
) + """,
sup AS (SELECT itemset, k, CAST(c AS DOUBLE) / n.n AS support FROM lvl JOIN n ON lvl.g = n.g),
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2),
rules AS (SELECT r.antecedent, r.consequent, r.support / a.support AS confidence
          FROM r JOIN sup a ON a.itemset = r.antecedent),
hold AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL AND source_file = 'holdout.txt'),
asked AS (SELECT DISTINCT viewer_id FROM hold),
tb AS (SELECT b AS viewer_id, list(i) AS items FROM tx WHERE b IN (SELECT viewer_id FROM asked) GROUP BY b),
fired AS (SELECT tb.viewer_id, rules.antecedent, rules.consequent
          FROM tb JOIN rules ON list_has_all(tb.items, rules.antecedent) AND NOT list_contains(tb.items, rules.consequent)),
counts AS (SELECT f.antecedent, f.consequent, count(*) AS n_fired,
                  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hold h WHERE h.viewer_id = f.viewer_id AND h.title_id = f.consequent)) AS n_hit
           FROM fired f GROUP BY f.antecedent, f.consequent)
SELECT rules.antecedent, rules.consequent, rules.confidence,
       CAST(coalesce(counts.n_fired, 0) AS BIGINT) AS n_fired, CAST(coalesce(counts.n_hit, 0) AS BIGINT) AS n_hit,
       CASE WHEN coalesce(counts.n_fired, 0) > 0 THEN CAST(counts.n_hit AS DOUBLE) / counts.n_fired END AS hit_rate
FROM rules LEFT JOIN counts ON counts.antecedent = rules.antecedent AND counts.consequent = rules.consequent"""

# Per-block counting: level one per block by line count, baskets from
# lines of passing blocks, later levels by distinct viewers, N over all lines.
_BLOCK_LEVELS = r""",
n AS (SELECT count(DISTINCT b) AS n FROM allr),
pb AS (SELECT i, block_id, count(*) AS c FROM allr GROUP BY i, block_id
       HAVING CAST(count(*) AS DOUBLE) / (SELECT n FROM n) > CAST(0.15 AS DOUBLE)),
one AS (SELECT i, max(c) AS c FROM pb GROUP BY i),
tx AS (SELECT DISTINCT b, i FROM allr WHERE (i, block_id) IN (SELECT (i, block_id) FROM pb)),
bk AS (SELECT b, list(i ORDER BY i) AS items FROM tx GROUP BY b),
lvl(itemset, k, c) AS (
  SELECT [i], 1, c FROM one
  UNION ALL
  SELECT list_append(l.itemset, x), any_value(l.k) + 1, count(*)
  FROM lvl l JOIN bk ON list_has_all(bk.items, l.itemset), unnest(bk.items) AS u(x)
  WHERE x > l.itemset[-1]
  GROUP BY list_append(l.itemset, x)
  HAVING CAST(count(*) AS DOUBLE) / (SELECT n FROM n) > CAST(0.15 AS DOUBLE)
),
sup AS (SELECT itemset, k, c, CAST(c AS DOUBLE) / (SELECT n FROM n) AS support FROM lvl)"""

_PER_BLOCK = "WITH RECURSIVE " + BLOCK_LINES + """,
allr AS (SELECT viewer_id AS b, title_id AS i, block_id FROM block_rows WHERE viewer_id IS NOT NULL)""" + _BLOCK_LEVELS
_SUPPORTS = """
SELECT itemset, CAST(k AS INTEGER) AS k, CAST(c AS BIGINT) AS support_count, support FROM sup"""

PER_BLOCK_ITEMSETS = _PER_BLOCK + _SUPPORTS

PER_BLOCK_RULES = _PER_BLOCK + """,
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2)
SELECT r.antecedent, r.consequent, CAST(r.k AS INTEGER) AS k, r.support, r.support / a.support AS confidence
FROM r JOIN sup a ON a.itemset = r.antecedent"""

# Level sizes of the plain level-wise run: unpruned candidates (unions of
# two frequent sets one smaller), frequent sets, and baskets holding at least
# one candidate; a level is reported while the level below has two sets.
LEVEL_SUMMARY = frequent_sets(RATINGS_TX, "0.1") + """,
cnt AS (SELECT k, count(*) AS n FROM lvl GROUP BY k),
cand AS (SELECT DISTINCT list_sort(list_distinct(list_concat(a.itemset, b.itemset))) AS itemset, a.k + 1 AS k
         FROM lvl a JOIN lvl b ON a.k = b.k AND a.itemset < b.itemset
         WHERE len(list_distinct(list_concat(a.itemset, b.itemset))) = a.k + 1),
levels AS (SELECT k + 1 AS k FROM cnt WHERE n >= 2),
upper AS (
  SELECT levels.k,
         (SELECT count(*) FROM cand WHERE cand.k = levels.k) AS n_candidates,
         coalesce((SELECT n FROM cnt WHERE cnt.k = levels.k), 0) AS n_frequent,
         (SELECT count(DISTINCT bk.b) FROM bk JOIN cand ON cand.k = levels.k AND list_has_all(bk.items, cand.itemset))
           AS n_baskets_kept
  FROM levels),
first AS (
  SELECT 1 AS k, (SELECT count(DISTINCT i) FROM tx) AS n_candidates,
         coalesce((SELECT n FROM cnt WHERE k = 1), 0) AS n_frequent,
         (SELECT count(DISTINCT b) FROM tx WHERE [i] IN (SELECT itemset FROM lvl WHERE k = 1)) AS n_baskets_kept)
SELECT CAST(k AS INTEGER) AS k, CAST(n_candidates AS BIGINT) AS n_candidates, CAST(n_frequent AS BIGINT) AS n_frequent,
       CAST(n_baskets_kept AS BIGINT) AS n_baskets_kept
FROM (SELECT * FROM first UNION ALL SELECT * FROM upper)"""

# Per-block counting of the raw download: a block for every header line.
RAW_PER_BLOCK_ITEMSETS = "WITH RECURSIVE " + RAW_LINES + """,
allr AS (SELECT viewer_id AS b, title_id AS i, source_file || ':' || header_line_no AS block_id FROM raw_rows)""" + (
    _BLOCK_LEVELS + _SUPPORTS
)

DECADE_ITEMSETS = frequent_sets(
    "SELECT CAST(release_year // 10 * 10 AS INTEGER) AS g, viewer_id AS b, title_id AS i "
    "FROM title_ratings JOIN titles USING (title_id)",
    "0.1",
) + """
SELECT lvl.g AS release_decade, itemset, CAST(k AS INTEGER) AS k, CAST(c AS BIGINT) AS support_count,
       CAST(c AS DOUBLE) / n.n AS support
FROM lvl JOIN n ON lvl.g = n.g"""

EARLIER_RUN_CHANGES = frequent_sets(RATINGS_TX, "0.15", pre=LEVEL_SETS + ",") + """,
old AS (SELECT itemset, support AS old_support FROM sets WHERE support IS NOT NULL),
every AS (SELECT itemset FROM old UNION SELECT itemset FROM lvl),
held AS (SELECT every.itemset, count(bk.b) AS c FROM every LEFT JOIN bk ON list_has_all(bk.items, every.itemset)
         GROUP BY every.itemset)
SELECT held.itemset, CAST(len(held.itemset) AS INTEGER) AS k, old_support,
       coalesce(CAST(held.c AS DOUBLE) / (SELECT n FROM n), 0) AS new_support,
       CASE WHEN old_support IS NULL THEN 'new' WHEN lvl.itemset IS NULL THEN 'gone' ELSE 'kept' END AS change
FROM held LEFT JOIN old ON old.itemset = held.itemset LEFT JOIN lvl ON lvl.itemset = held.itemset"""

# Each frequent order is continued by what its followers rated on a later day.
TITLE_SEQUENCES = """WITH RECURSIVE
f AS (SELECT viewer_id AS b, title_id AS i, min(rated_on) AS d FROM title_ratings
      WHERE viewer_id IS NOT NULL AND rated_on IS NOT NULL GROUP BY viewer_id, title_id),
n AS (SELECT count(DISTINCT b) AS n FROM f),
v AS (SELECT b, list(i ORDER BY i) AS items, list(d ORDER BY i) AS days FROM f GROUP BY b),
lvl(s, k, c) AS (
  SELECT [i], 1, count(*) FROM f GROUP BY i
  HAVING CAST(count(*) AS DOUBLE) / (SELECT n FROM n) > CAST(0.02 AS DOUBLE)
  UNION ALL
  SELECT list_append(s, f.i), any_value(k) + 1, count(*)
  FROM (SELECT l.s, l.k, v.b, list_transform(l.s, lambda x: v.days[list_position(v.items, x)]) AS days
        FROM lvl l JOIN v ON list_has_all(v.items, l.s)) AS x
  JOIN f ON f.b = x.b AND f.d > x.days[-1]
  WHERE list_sort(list_distinct(x.days)) = x.days
  GROUP BY list_append(s, f.i)
  HAVING CAST(count(*) AS DOUBLE) / (SELECT n FROM n) > CAST(0.02 AS DOUBLE))
SELECT s AS sequence, CAST(k AS INTEGER) AS k, CAST(c AS BIGINT) AS support_count,
       CAST(c AS DOUBLE) / (SELECT n FROM n) AS support
FROM lvl"""

SIMILAR_TITLES = """WITH tx AS (SELECT DISTINCT viewer_id, title_id FROM title_ratings WHERE viewer_id IS NOT NULL),
c AS (SELECT title_id, count(*) AS c FROM tx GROUP BY title_id),
p AS (SELECT a.title_id, b.title_id AS similar_title_id, count(*) AS n_both
      FROM tx a JOIN tx b ON a.viewer_id = b.viewer_id AND a.title_id <> b.title_id GROUP BY ALL),
s AS (SELECT p.*, CAST(n_both AS DOUBLE) / (ca.c + cb.c - n_both) AS similarity
      FROM p JOIN c ca ON ca.title_id = p.title_id JOIN c cb ON cb.title_id = p.similar_title_id),
r AS (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY similarity DESC, similar_title_id) AS rank FROM s)
SELECT title_id, CAST(rank AS INTEGER) AS rank, similar_title_id, n_both, similarity FROM r WHERE rank <= 10"""

LATEST_RATINGS = """SELECT viewer_id, title_id, rating, rated_on, ingested_at FROM title_ratings
WHERE source_file <> 'holdout.txt' AND viewer_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY viewer_id, title_id ORDER BY rated_on DESC, ingested_at DESC, rating DESC) = 1"""

YEARLY_PAIR_SUPPORT = """WITH tx AS (SELECT DISTINCT year(rated_on) AS y, viewer_id AS b, title_id AS i FROM title_ratings
           WHERE viewer_id IS NOT NULL AND rated_on IS NOT NULL),
n AS (SELECT y, count(DISTINCT b) AS n FROM tx GROUP BY y),
ft AS (SELECT tx.* FROM tx JOIN n USING (y)
       QUALIFY CAST(count(*) OVER (PARTITION BY y, i) AS DOUBLE) / n > CAST(0.01 AS DOUBLE)),
p AS (SELECT a.y, [a.i, b.i] AS itemset, count(*) AS c FROM ft a JOIN ft b ON a.y = b.y AND a.b = b.b AND a.i < b.i
      GROUP BY ALL),
s AS (SELECT p.*, CAST(c AS DOUBLE) / n.n AS support FROM p JOIN n USING (y))
SELECT CAST(y AS INTEGER) AS year, itemset, c AS support_count, support, support > CAST(0.01 AS DOUBLE) AS frequent,
       CAST(count(*) FILTER (WHERE support > CAST(0.01 AS DOUBLE)) OVER (PARTITION BY itemset) AS INTEGER) AS frequent_years
FROM s"""

RULE_LIFT = frequent_sets(RATINGS_TX, "0.1") + """,
sup AS (SELECT itemset, k, CAST(c AS DOUBLE) / n.n AS support FROM lvl JOIN n ON lvl.g = n.g),
r AS (SELECT itemset, k, support, t AS consequent, list_filter(itemset, lambda y: y <> t) AS antecedent
      FROM sup, unnest(itemset) AS u(t) WHERE k >= 2)
SELECT r.antecedent, r.consequent, CAST(r.k AS INTEGER) AS k, r.support, r.support / a.support AS confidence,
       r.support / a.support / c.support AS lift, r.support - a.support * c.support AS leverage
FROM r JOIN sup a ON a.itemset = r.antecedent JOIN sup c ON c.itemset = [r.consequent]"""

SPLIT_BLOCK_TITLES = "WITH " + BLOCK_LINES + """,
n AS (SELECT count(DISTINCT viewer_id) AS n FROM block_rows),
b AS (SELECT title_id, block_id, CAST(count(*) AS DOUBLE) / (SELECT n FROM n) > CAST(0.15 AS DOUBLE) AS passed
      FROM block_rows GROUP BY title_id, block_id),
v AS (SELECT title_id, viewer_id, bool_or(passed) AS stays FROM block_rows JOIN b USING (title_id, block_id)
      GROUP BY title_id, viewer_id),
t AS (SELECT title_id, count(*) AS n_blocks, count(*) FILTER (WHERE passed) AS n_passing FROM b GROUP BY title_id)
SELECT title_id, any_value(n_blocks), any_value(n_passing), count(*), count(*) FILTER (WHERE NOT stays)
FROM t JOIN v USING (title_id) WHERE n_passing BETWEEN 1 AND n_blocks - 1
GROUP BY title_id"""

DOWNLOAD_DIFFERENCES = "WITH " + BLOCK_LINES + "," + RAW_LINES + """
SELECT title_id, viewer_id, rating, rated_on, count(*) FILTER (WHERE d) AS n_download, count(*) FILTER (WHERE NOT d) AS n_blocks
FROM (SELECT title_id, viewer_id, rating, rated_on, true AS d FROM raw_rows
      UNION ALL SELECT title_id, viewer_id, rating, rated_on, false FROM block_rows)
GROUP BY ALL HAVING count(*) FILTER (WHERE d) <> count(*) FILTER (WHERE NOT d)"""

# Every month's end looks at all rows up to it.
RATING_HISTORY = """WITH u AS (SELECT * FROM title_ratings WHERE source_file <> 'holdout.txt' AND viewer_id IS NOT NULL
           AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(rated_on)), date_trunc('month', max(rated_on)), INTERVAL 1 MONTH)) AS DATE)
      AS month FROM u),
e AS (SELECT month, count(DISTINCT viewer_id) AS n FROM m JOIN u ON rated_on < month + INTERVAL 1 MONTH GROUP BY month),
c AS (SELECT month, title_id, viewer_id, arg_max(rating, (rated_on, ingested_at, rating)) AS rating
      FROM m JOIN u ON rated_on < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT title_id, month, count(*) AS n_viewers, CAST(count(*) AS DOUBLE) / any_value(n) AS support, avg(rating) AS mean_rating
FROM c JOIN e USING (month) GROUP BY title_id, month"""
