"""Reference SQL (DuckDB dialect) for the reports, used by the tests as an independent check.

The landed tables are registered as views under their own names.  The SQL is
written the direct way — the snapshot merge as a recursive query over
snapshots, scores as a join of source, link and target — not with the
rewrites the Spark plans use, so that the two can disagree when one is wrong.
Timestamps are naive UTC.
"""

from __future__ import annotations

# Valid landed page rows, the winning row per snapshot and id, and the page
# state after each snapshot k (k = 1 is the first snapshot) as a recursion.
MERGED_STATE = r"""
valid_page AS (
  SELECT page_id, snapshot, page_namespace, page_title, page_touched, loaded_at,
         strptime(page_touched, '%Y%m%d%H%M%S') AS touched_at
  FROM (SELECT DISTINCT page_id, snapshot, page_namespace, page_title, page_touched, loaded_at FROM wiki_page)
  WHERE page_namespace IS NOT NULL AND page_title IS NOT NULL AND page_touched IS NOT NULL
    AND strlen(page_title) <= 255
    AND regexp_full_match(page_touched, '[0-9]{14}')
    AND try_strptime(page_touched, '%Y%m%d%H%M%S') IS NOT NULL
),
staged AS (
  SELECT snapshot, page_id, page_namespace, page_title, touched_at AS page_touched
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot, page_id
                                     ORDER BY touched_at DESC, loaded_at DESC, page_title DESC) AS rn
        FROM valid_page)
  WHERE rn = 1
),
snaps AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS k FROM (SELECT DISTINCT snapshot FROM staged)),
st AS (SELECT s.*, n.k FROM staged s JOIN snaps n USING (snapshot)),
state(k, page_id, page_namespace, page_title, page_touched, first_k) AS (
  SELECT 0, NULL::BIGINT, NULL::INT, NULL::VARCHAR, NULL::TIMESTAMP, NULL::BIGINT
  UNION ALL
  SELECT cur_k + 1, page_id, page_namespace, page_title,
         CASE WHEN known THEN coalesce(new_touch, page_touched) ELSE page_touched END, first_k
  FROM (
    SELECT *,
           max(CASE WHEN known THEN page_id END) OVER (PARTITION BY page_namespace, page_title) AS owner,
           max(CASE WHEN NOT known THEN page_touched END) OVER (PARTITION BY page_namespace, page_title) AS new_touch
    FROM (
      SELECT coalesce(p.page_id, s.page_id) AS page_id, p.page_id IS NOT NULL AS known,
             coalesce(s.page_namespace, p.page_namespace) AS page_namespace,
             coalesce(s.page_title, p.page_title) AS page_title,
             coalesce(s.page_touched, p.page_touched) AS page_touched,
             coalesce(p.first_k, s.k) AS first_k, s.k AS s_k, max(p.k) OVER () AS cur_k
      FROM state p FULL JOIN st s ON p.page_id = s.page_id AND s.k = p.k + 1
    ) j
    WHERE (s_k IS NULL OR s_k = cur_k + 1) AND cur_k < (SELECT max(k) FROM snaps)
  ) w
  WHERE (known OR owner IS NULL) AND page_id IS NOT NULL
),
states AS (SELECT s.k, n.snapshot, s.page_id, s.page_namespace, s.page_title, s.page_touched
           FROM state s JOIN snaps n USING (k)),
page AS (SELECT page_id, page_namespace, page_title, page_touched FROM states WHERE k = (SELECT max(k) FROM snaps)),
link_staged AS (
  SELECT DISTINCT snapshot, pl_from, pl_namespace, pl_title FROM wiki_pagelinks
  WHERE pl_title IS NOT NULL AND strlen(pl_title) <= 255
),
link_judged AS (
  SELECT l.*, EXISTS (SELECT 1 FROM states p
                      WHERE p.page_id = l.pl_from
                        AND p.k = (SELECT max(k) FROM snaps n WHERE n.snapshot <= l.snapshot)) AS kept
  FROM link_staged l
),
pagelinks AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM link_judged WHERE kept),
member_staged AS (
  SELECT DISTINCT snapshot, cl_from, cl_to FROM wiki_categorylinks WHERE strlen(cl_to) <= 255
),
member_judged AS (
  SELECT m.*, EXISTS (SELECT 1 FROM states p
                      WHERE p.page_id = m.cl_from
                        AND p.k = (SELECT max(k) FROM snaps n WHERE n.snapshot <= m.snapshot)) AS kept
  FROM member_staged m
),
categorylinks AS (SELECT DISTINCT cl_from, cl_to FROM member_judged WHERE kept),
pageoutdatedness AS (
  SELECT s.page_id, max((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000)::BIGINT AS page_behind
  FROM page s JOIN pagelinks l ON s.page_id = l.pl_from
       JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  GROUP BY s.page_id
  HAVING max((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000) > 0
),
pageoutdatedness_target_newer AS (
  SELECT s.page_id, max((epoch_us(t.page_touched) - epoch_us(s.page_touched)) // 1000000)::BIGINT AS page_behind
  FROM page s JOIN pagelinks l ON s.page_id = l.pl_from
       JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  GROUP BY s.page_id
  HAVING max((epoch_us(t.page_touched) - epoch_us(s.page_touched)) // 1000000) > 0
),
category_size AS (SELECT cl_to AS category, count(*)::BIGINT AS size FROM categorylinks GROUP BY cl_to)
"""


def _with(body: str) -> str:
    return "WITH RECURSIVE " + MERGED_STATE + body


def _ranking(scores: str, limit: str = "LIMIT 10", size_col: str = "") -> str:
    return f""",
winner AS (
  SELECT category, page_id, page_behind FROM (
    SELECT c.cl_to AS category, c.cl_from AS page_id, o.page_behind,
           row_number() OVER (PARTITION BY c.cl_to ORDER BY o.page_behind DESC, c.cl_from) AS rn
    FROM categorylinks c JOIN {scores} o ON c.cl_from = o.page_id) WHERE rn = 1
)
SELECT w.category, w.page_id, p.page_namespace, p.page_title, w.page_behind AS page_outdatedness{size_col}
FROM winner w JOIN category_size z USING (category) JOIN page p USING (page_id)
ORDER BY z.size DESC, w.category {limit}
"""


CATEGORY_OUTDATED_SQL = _with(_ranking("pageoutdatedness"))

MONTHLY_REFRESH_SQL = CATEGORY_OUTDATED_SQL

CATEGORY_OUTDATED_ALL_SQL = _with(_ranking("pageoutdatedness", limit="", size_col=", z.size AS category_size"))

CATEGORY_OUTDATED_TARGET_NEWER_SQL = _with(_ranking("pageoutdatedness_target_newer"))

CATEGORY_OUTDATED_TIES_SQL = _with(""",
best AS (SELECT c.cl_to AS category, max(o.page_behind) AS page_behind
         FROM categorylinks c JOIN pageoutdatedness o ON c.cl_from = o.page_id GROUP BY c.cl_to)
SELECT c.cl_to AS category, c.cl_from AS page_id, p.page_namespace, p.page_title, o.page_behind AS page_outdatedness
FROM categorylinks c JOIN pageoutdatedness o ON c.cl_from = o.page_id
     JOIN best b ON b.category = c.cl_to AND b.page_behind = o.page_behind
     JOIN category_size z ON z.category = c.cl_to JOIN page p ON p.page_id = c.cl_from
ORDER BY z.size DESC, c.cl_to, c.cl_from LIMIT 10
""")

MERGED_PAGES_SQL = _with("SELECT * FROM page")
MERGED_PAGELINKS_SQL = _with("SELECT * FROM pagelinks")
MERGED_CATEGORYLINKS_SQL = _with("SELECT * FROM categorylinks")
PAGE_OUTDATEDNESS_SQL = _with("SELECT * FROM pageoutdatedness")
PAGE_OUTDATEDNESS_TARGET_NEWER_SQL = _with("SELECT * FROM pageoutdatedness_target_newer")
CATEGORY_SIZES_SQL = _with("SELECT * FROM category_size")

LARGEST_CATEGORIES_SQL = _with("""
SELECT category, size, row_number() OVER (ORDER BY size DESC, category)::INT AS rank_no
FROM category_size ORDER BY size DESC, category LIMIT 10
""")

LINK_GAPS_SQL = _with("""
SELECT l.pl_from, l.pl_namespace, l.pl_title, t.page_id AS target_id,
       ((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000)::BIGINT AS gap_seconds
FROM pagelinks l JOIN page s ON s.page_id = l.pl_from
     JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
""")

RANK_IN_CATEGORY_SQL = _with("""
SELECT c.cl_to AS category, c.cl_from AS page_id, o.page_behind,
       dense_rank() OVER (PARTITION BY c.cl_to ORDER BY o.page_behind DESC)::INT AS rnk
FROM categorylinks c JOIN pageoutdatedness o ON c.cl_from = o.page_id
""")

MOST_OUTDATED_PAGES_SQL = _with("""
SELECT row_number() OVER (ORDER BY o.page_behind DESC, o.page_id)::INT AS rank_no,
       o.page_id, p.page_namespace, p.page_title, o.page_behind
FROM pageoutdatedness o JOIN page p USING (page_id)
ORDER BY o.page_behind DESC, o.page_id LIMIT 100
""")

OUTDATEDNESS_BY_NAMESPACE_SQL = _with("""
SELECT p.page_namespace, count(*)::BIGINT AS n_pages, max(o.page_behind) AS max_behind,
       min(o.page_behind) AS min_behind, avg(o.page_behind)::DOUBLE AS avg_behind
FROM pageoutdatedness o JOIN page p USING (page_id) GROUP BY p.page_namespace
""")

OUTDATEDNESS_EVIDENCE_SQL = _with("""
SELECT page_id, page_behind, target_id, target_namespace, target_title FROM (
  SELECT o.page_id, o.page_behind, t.page_id AS target_id, t.page_namespace AS target_namespace,
         t.page_title AS target_title,
         row_number() OVER (PARTITION BY o.page_id ORDER BY t.page_id) AS rn
  FROM pageoutdatedness o JOIN page s ON s.page_id = o.page_id
       JOIN pagelinks l ON l.pl_from = o.page_id
       JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  WHERE (epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000 = o.page_behind
) WHERE rn = 1
""")

CATEGORY_MEMBERS_SQL = _with("""
SELECT p.page_id, p.page_namespace, p.page_title, o.page_behind
FROM categorylinks c JOIN page p ON p.page_id = c.cl_from LEFT JOIN pageoutdatedness o ON o.page_id = c.cl_from
WHERE c.cl_to = 'Articles_with_unverified_claims'
""")

WANTED_PAGES_SQL = _with("""
SELECT l.pl_namespace, l.pl_title, count(DISTINCT l.pl_from)::BIGINT AS n_sources
FROM pagelinks l LEFT JOIN page p ON p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
WHERE p.page_id IS NULL GROUP BY l.pl_namespace, l.pl_title
""")

PAGE_IN_DEGREE_SQL = _with("""
SELECT p.page_id, p.page_namespace, p.page_title, count(DISTINCT l.pl_from)::BIGINT AS n_sources
FROM pagelinks l JOIN page p ON p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
GROUP BY p.page_id, p.page_namespace, p.page_title
""")

PAGE_OUT_DEGREE_SQL = _with("""
SELECT l.pl_from AS page_id, count(*)::BIGINT AS n_links, count(p.page_id)::BIGINT AS n_resolved,
       (count(*) - count(p.page_id))::BIGINT AS n_dangling
FROM pagelinks l LEFT JOIN page p ON p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
GROUP BY l.pl_from
""")

SELF_LINKS_SQL = _with("""
SELECT p.page_id, p.page_namespace, p.page_title FROM page p
WHERE EXISTS (SELECT 1 FROM pagelinks l WHERE l.pl_from = p.page_id
              AND l.pl_namespace = p.page_namespace AND l.pl_title = p.page_title)
""")

UNREFERENCED_PAGES_SQL = _with("""
SELECT p.page_id, p.page_namespace, p.page_title FROM page p
WHERE NOT EXISTS (SELECT 1 FROM pagelinks l WHERE l.pl_namespace = p.page_namespace
                  AND l.pl_title = p.page_title AND l.pl_from <> p.page_id)
""")

CROSS_NAMESPACE_LINKS_SQL = _with("""
SELECT s.page_namespace AS from_ns, t.page_namespace AS to_ns, a.ns_name AS from_name, b.ns_name AS to_name,
       count(*)::BIGINT AS n_links
FROM pagelinks l JOIN page s ON s.page_id = l.pl_from
     JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
     LEFT JOIN namespaces a ON a.ns_id = s.page_namespace LEFT JOIN namespaces b ON b.ns_id = t.page_namespace
GROUP BY 1, 2, 3, 4
""")

LINK_TARGET_SKEW_SQL = _with("""
SELECT pl_namespace, pl_title, count(*)::BIGINT AS n_links,
       (count(*) / (SELECT count(*) FROM pagelinks))::DOUBLE AS share
FROM pagelinks GROUP BY pl_namespace, pl_title
ORDER BY n_links DESC, pl_namespace, pl_title LIMIT 64
""")

FIND_ORPHAN_PAGELINKS_SQL = _with("SELECT snapshot, pl_from, pl_namespace, pl_title FROM link_judged WHERE NOT kept")
FIND_ORPHAN_CATEGORYLINKS_SQL = _with("SELECT snapshot, cl_from, cl_to FROM member_judged WHERE NOT kept")

ORPHAN_SOURCE_SUMMARY_SQL = _with("""
, orphans AS (
  SELECT pl_from AS src, snapshot, 1 AS pl, 0 AS cl FROM link_judged WHERE NOT kept
  UNION ALL SELECT cl_from, snapshot, 0, 1 FROM member_judged WHERE NOT kept
)
SELECT src, sum(pl)::BIGINT AS n_pagelinks, sum(cl)::BIGINT AS n_categorylinks,
       min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       bool_or(src IN (SELECT page_id FROM page)) AS later_page
FROM orphans GROUP BY src
""")

CONFORM_PAGES_SQL = """
SELECT page_id, snapshot, page_namespace, page_title, page_touched,
  CASE WHEN page_namespace IS NULL OR page_title IS NULL OR page_touched IS NULL THEN 'null_field'
       WHEN strlen(page_title) > 255 THEN 'title_too_long'
       ELSE 'bad_touched' END AS reason
FROM (SELECT DISTINCT * FROM wiki_page)
WHERE page_namespace IS NULL OR page_title IS NULL OR page_touched IS NULL OR strlen(page_title) > 255
   OR NOT regexp_full_match(page_touched, '[0-9]{14}') OR try_strptime(page_touched, '%Y%m%d%H%M%S') IS NULL
"""

PARSE_TOUCHED_SQL = """
SELECT DISTINCT page_id, snapshot, page_touched,
  CASE WHEN regexp_full_match(page_touched, '[0-9]{14}') THEN try_strptime(page_touched, '%Y%m%d%H%M%S') END
    AS touched_at
FROM wiki_page
"""

PAGE_KEY_VIOLATIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM wiki_page)
SELECT snapshot, 'page_id' AS key_kind, page_id, NULL::INT AS page_namespace, NULL::VARCHAR AS page_title,
       count(*)::BIGINT AS n
FROM rows GROUP BY snapshot, page_id HAVING count(*) > 1
UNION ALL
SELECT snapshot, 'title', NULL::BIGINT, page_namespace, page_title, count(DISTINCT page_id)::BIGINT
FROM rows WHERE page_namespace IS NOT NULL AND page_title IS NOT NULL
GROUP BY snapshot, page_namespace, page_title HAVING count(DISTINCT page_id) > 1
"""

FUTURE_TOUCHED_PAGES_SQL = "WITH RECURSIVE " + MERGED_STATE + """
SELECT DISTINCT snapshot, page_id, touched_at,
       ((epoch_us(touched_at) - epoch_us(snapshot::TIMESTAMP)) // 1000000)::BIGINT AS ahead_seconds
FROM valid_page WHERE touched_at >= snapshot::TIMESTAMP + INTERVAL 1 DAY
"""

STAGE_PAGE_SNAPSHOT_SQL = _with(
    "SELECT snapshot, page_id, page_namespace, page_title, page_touched AS touched_at FROM staged"
)

RENAMED_PAGES_SQL = _with("""
SELECT a.snapshot, a.page_id, b.page_namespace AS old_namespace, b.page_title AS old_title,
       a.page_namespace AS new_namespace, a.page_title AS new_title
FROM states a JOIN states b ON a.page_id = b.page_id AND b.k = a.k - 1
WHERE a.page_namespace <> b.page_namespace OR a.page_title <> b.page_title
""")

PAGE_CHANGES_SQL = _with("""
SELECT a.snapshot, a.page_id,
  CASE WHEN b.page_id IS NULL THEN 'inserted'
       WHEN a.page_namespace <> b.page_namespace OR a.page_title <> b.page_title THEN 'renamed'
       WHEN a.page_touched <> b.page_touched THEN 'touched'
       WHEN s.page_id IS NOT NULL THEN 'unchanged'
       ELSE 'absent' END AS change
FROM states a LEFT JOIN states b ON a.page_id = b.page_id AND b.k = a.k - 1
     LEFT JOIN st s ON s.page_id = a.page_id AND s.k = a.k
""")

ID_TITLE_CONFLICTS_SQL = _with("""
SELECT s.snapshot, s.page_id AS new_id, a.page_id AS kept_id, s.page_namespace, s.page_title
FROM st s JOIN states a ON a.k = s.k AND a.page_namespace = s.page_namespace AND a.page_title = s.page_title
WHERE a.page_id <> s.page_id
  AND NOT EXISTS (SELECT 1 FROM states b WHERE b.k = s.k - 1 AND b.page_id = s.page_id)
""")

LOAD_SNAPSHOT_AUDIT_SQL = _with("""
, page_counts AS (
  SELECT snapshot, count(*) AS staged_rows,
         count(*) FILTER (WHERE NOT coalesce(v, false)) AS rejected_rows,
         count(*) FILTER (WHERE v) AS valid_rows, count(DISTINCT CASE WHEN v THEN page_id END) AS kept_rows
  FROM (SELECT *, page_namespace IS NOT NULL AND page_title IS NOT NULL AND page_touched IS NOT NULL
                  AND strlen(page_title) <= 255 AND regexp_full_match(page_touched, '[0-9]{14}')
                  AND try_strptime(page_touched, '%Y%m%d%H%M%S') IS NOT NULL AS v FROM wiki_page)
  GROUP BY snapshot
),
link_counts AS (
  SELECT snapshot, count(*) AS staged_rows,
         count(*) FILTER (WHERE pl_title IS NULL OR strlen(pl_title) > 255) AS rejected_rows,
         count(*) FILTER (WHERE pl_title IS NOT NULL AND strlen(pl_title) <= 255) AS valid_rows
  FROM wiki_pagelinks GROUP BY snapshot
),
link_cls AS (SELECT snapshot, count(*) FILTER (WHERE NOT kept) AS orphan_rows, count(*) FILTER (WHERE kept) AS kept_rows
             FROM link_judged GROUP BY snapshot),
member_counts AS (
  SELECT snapshot, count(*) AS staged_rows, count(*) FILTER (WHERE strlen(cl_to) > 255) AS rejected_rows,
         count(*) FILTER (WHERE strlen(cl_to) <= 255) AS valid_rows
  FROM wiki_categorylinks GROUP BY snapshot
),
member_cls AS (SELECT snapshot, count(*) FILTER (WHERE NOT kept) AS orphan_rows, count(*) FILTER (WHERE kept) AS kept_rows
               FROM member_judged GROUP BY snapshot),
link_first AS (SELECT pl_from, pl_namespace, pl_title, min(snapshot) AS f FROM link_judged WHERE kept GROUP BY 1, 2, 3),
member_first AS (SELECT cl_from, cl_to, min(snapshot) AS f FROM member_judged WHERE kept GROUP BY 1, 2)
SELECT snapshot, 'page' AS table_name, staged_rows::BIGINT, rejected_rows::BIGINT,
       (valid_rows - kept_rows)::BIGINT AS repeated_rows, 0::BIGINT AS orphan_rows, kept_rows::BIGINT,
       (SELECT count(*) FROM states s WHERE s.snapshot = c.snapshot)::BIGINT AS production_rows
FROM page_counts c
UNION ALL
SELECT c.snapshot, 'pagelinks', c.staged_rows, c.rejected_rows, c.valid_rows - l.orphan_rows - l.kept_rows,
       l.orphan_rows, l.kept_rows, (SELECT count(*) FROM link_first f WHERE f.f <= c.snapshot)
FROM link_counts c JOIN link_cls l USING (snapshot)
UNION ALL
SELECT c.snapshot, 'categorylinks', c.staged_rows, c.rejected_rows, c.valid_rows - l.orphan_rows - l.kept_rows,
       l.orphan_rows, l.kept_rows, (SELECT count(*) FROM member_first f WHERE f.f <= c.snapshot)
FROM member_counts c JOIN member_cls l USING (snapshot)
""")

OUTDATEDNESS_BY_SNAPSHOT_SQL = _with("""
, links_k AS (SELECT n.k, f.pl_from, f.pl_namespace, f.pl_title
              FROM (SELECT pl_from, pl_namespace, pl_title, min(snapshot) AS f FROM link_judged WHERE kept GROUP BY 1, 2, 3) f
              JOIN snaps n ON f.f <= n.snapshot)
SELECT n.snapshot, s.page_id,
       max((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000)::BIGINT AS page_behind
FROM states s JOIN links_k l ON s.page_id = l.pl_from AND l.k = s.k
     JOIN states t ON t.k = s.k AND t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
     JOIN snaps n ON n.k = s.k
GROUP BY n.snapshot, s.page_id
HAVING max((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000) > 0
""")

CATEGORY_WINNER_HISTORY_SQL = _with("""
, links_k AS (SELECT n.k, f.pl_from, f.pl_namespace, f.pl_title
              FROM (SELECT pl_from, pl_namespace, pl_title, min(snapshot) AS f FROM link_judged WHERE kept GROUP BY 1, 2, 3) f
              JOIN snaps n ON f.f <= n.snapshot),
members_k AS (SELECT n.k, f.cl_from, f.cl_to
              FROM (SELECT cl_from, cl_to, min(snapshot) AS f FROM member_judged WHERE kept GROUP BY 1, 2) f
              JOIN snaps n ON f.f <= n.snapshot),
scores_k AS (
  SELECT s.k, s.page_id, max((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000) AS page_behind
  FROM states s JOIN links_k l ON s.page_id = l.pl_from AND l.k = s.k
       JOIN states t ON t.k = s.k AND t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  GROUP BY s.k, s.page_id
  HAVING max((epoch_us(s.page_touched) - epoch_us(t.page_touched)) // 1000000) > 0
),
sizes_k AS (SELECT k, cl_to AS category, count(*) AS size FROM members_k GROUP BY k, cl_to),
winners_k AS (
  SELECT * FROM (
    SELECT m.k, m.cl_to AS category, m.cl_from AS page_id, o.page_behind,
           row_number() OVER (PARTITION BY m.k, m.cl_to ORDER BY o.page_behind DESC, m.cl_from) AS rn
    FROM members_k m JOIN scores_k o ON o.k = m.k AND o.page_id = m.cl_from) WHERE rn = 1
),
ranked AS (
  SELECT w.*, z.size, row_number() OVER (PARTITION BY w.k ORDER BY z.size DESC, w.category) AS pos
  FROM winners_k w JOIN sizes_k z ON z.k = w.k AND z.category = w.category
)
SELECT n.snapshot, r.category, r.page_id, p.page_namespace, p.page_title, r.page_behind::BIGINT AS page_outdatedness
FROM ranked r JOIN states p ON p.k = r.k AND p.page_id = r.page_id JOIN snaps n ON n.k = r.k
WHERE r.pos <= 10
""")

SCORE_CHANGES_SQL = f"""
WITH scores AS ({OUTDATEDNESS_BY_SNAPSHOT_SQL}),
snaps AS (SELECT snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS next
          FROM (SELECT DISTINCT snapshot FROM wiki_page)),
ended AS (SELECT s.next AS snapshot, page_id, page_behind FROM scores JOIN snaps s USING (snapshot) WHERE s.next IS NOT NULL)
SELECT snapshot, page_id, o.page_behind AS old_page_behind, n.page_behind AS new_page_behind
FROM scores n FULL JOIN ended o USING (snapshot, page_id)
WHERE o.page_behind IS DISTINCT FROM n.page_behind
"""

TABLE_SIZES_SQL = f"""
WITH sizes AS (
  SELECT snapshot, table_name, production_rows AS n_rows FROM ({LOAD_SNAPSHOT_AUDIT_SQL})
  UNION ALL SELECT snapshot, 'pageoutdatedness', count(*) FROM ({OUTDATEDNESS_BY_SNAPSHOT_SQL}) GROUP BY snapshot
  UNION ALL SELECT snapshot, 'categoryoutdated', count(*) FROM ({CATEGORY_WINNER_HISTORY_SQL}) GROUP BY snapshot
)
SELECT * FROM sizes WHERE snapshot IN (SELECT DISTINCT snapshot FROM wiki_page ORDER BY snapshot DESC LIMIT 2)
"""

LINK_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot, pl_from, pl_namespace, pl_title FROM wiki_pagelinks WHERE pl_title IS NOT NULL),
snaps AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM d)),
added AS (SELECT c.snapshot, c.pl_from, count(*) AS n FROM d c JOIN snaps s USING (snapshot)
          WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.snapshot = s.prev AND p.pl_from = c.pl_from
                            AND p.pl_namespace = c.pl_namespace AND p.pl_title = c.pl_title)
          GROUP BY 1, 2),
dropped AS (SELECT s.snapshot, p.pl_from, count(*) AS n FROM d p JOIN snaps s ON p.snapshot = s.prev
            WHERE NOT EXISTS (SELECT 1 FROM d c WHERE c.snapshot = s.snapshot AND c.pl_from = p.pl_from
                              AND c.pl_namespace = p.pl_namespace AND c.pl_title = p.pl_title)
            GROUP BY 1, 2)
SELECT coalesce(a.snapshot, r.snapshot) AS snapshot, coalesce(a.pl_from, r.pl_from) AS pl_from,
       coalesce(a.n, 0)::BIGINT AS n_added, coalesce(r.n, 0)::BIGINT AS n_dropped
FROM added a FULL JOIN dropped r ON a.snapshot = r.snapshot AND a.pl_from = r.pl_from
"""

MEMBERSHIP_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot, cl_from, cl_to FROM wiki_categorylinks),
snaps AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM d)),
added AS (SELECT c.snapshot, c.cl_to AS category, count(*) AS n FROM d c JOIN snaps s USING (snapshot)
          WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.snapshot = s.prev AND p.cl_from = c.cl_from AND p.cl_to = c.cl_to)
          GROUP BY 1, 2),
dropped AS (SELECT s.snapshot, p.cl_to AS category, count(*) AS n FROM d p JOIN snaps s ON p.snapshot = s.prev
            WHERE NOT EXISTS (SELECT 1 FROM d c WHERE c.snapshot = s.snapshot AND c.cl_from = p.cl_from AND c.cl_to = p.cl_to)
            GROUP BY 1, 2)
SELECT coalesce(a.snapshot, r.snapshot) AS snapshot, coalesce(a.category, r.category) AS category,
       coalesce(a.n, 0)::BIGINT AS n_added, coalesce(r.n, 0)::BIGINT AS n_dropped
FROM added a FULL JOIN dropped r ON a.snapshot = r.snapshot AND a.category = r.category
"""

REQUESTS = """
requests AS (SELECT DISTINCT request_id, received_at AT TIME ZONE 'UTC' AS received_at,
                    logged_at AT TIME ZONE 'UTC' AS logged_at, endpoint, category, sql_text FROM api_requests)
"""

API_REQUEST_DEDUP_SQL = "WITH " + REQUESTS + "SELECT * FROM requests"

API_REQUEST_VOLUME_SQL = "WITH " + REQUESTS + """
SELECT date_trunc('hour', received_at) AS hour, endpoint, count(*)::BIGINT AS n_requests
FROM requests GROUP BY 1, 2
"""

def _answers(final: str) -> str:
    ranking_body = _ranking("pageoutdatedness")
    return _with(
        ranking_body.split("\nSELECT w.category")[0]
        + """,
ranking AS (
  SELECT w.category, w.page_id, p.page_namespace, p.page_title, w.page_behind AS page_outdatedness
  FROM winner w JOIN category_size z USING (category) JOIN page p USING (page_id)
  ORDER BY z.size DESC, w.category LIMIT 10
),
"""
        + REQUESTS
        + """,
answers AS (
  SELECT r.request_id, r.received_at, r.category, g.category IS NOT NULL AS found,
         g.page_id, g.page_namespace, g.page_title, g.page_outdatedness
  FROM requests r LEFT JOIN ranking g ON g.category = r.category
  WHERE r.endpoint = '/outdated-page' AND r.category IS NOT NULL
)
"""
        + final
    )


LOOKUP_CATEGORY_REQUESTS_SQL = _answers("SELECT * FROM answers")

POPULAR_LOOKUPS_SQL = _answers("""
SELECT category, count(*)::BIGINT AS n_requests, count(*) FILTER (WHERE found)::BIGINT AS n_found
FROM answers GROUP BY category ORDER BY n_requests DESC, category LIMIT 20
""")

LOOKUP_HIT_RATE_DAILY_SQL = _answers("""
SELECT received_at::DATE AS day, count(*)::BIGINT AS n_lookups, count(*) FILTER (WHERE found)::BIGINT AS n_found,
       (count(*) FILTER (WHERE found))::DOUBLE / count(*) AS hit_rate
FROM answers GROUP BY 1
""")

LOOKUP_CATEGORY_SQL = "SELECT * FROM (" + CATEGORY_OUTDATED_SQL + ") WHERE category = 'Articles_with_unverified_claims'"

CATEGORY_GRAPH = """,
edges AS (SELECT DISTINCT p.page_title AS child, c.cl_to AS parent
          FROM categorylinks c JOIN page p ON p.page_id = c.cl_from WHERE p.page_namespace = 14),
walk(category, ancestor, distance) AS (
  SELECT child, parent, 1 FROM edges
  UNION
  SELECT w.category, e.parent, w.distance + 1 FROM walk w JOIN edges e ON e.child = w.ancestor
  WHERE w.distance < (SELECT count(*) FROM edges)
),
ancestors AS (SELECT category, ancestor, min(distance)::INT AS distance FROM walk GROUP BY 1, 2)
"""

CATEGORY_ANCESTORS_SQL = _with(CATEGORY_GRAPH + "SELECT * FROM ancestors")

CATEGORY_CYCLES_SQL = _with(
    CATEGORY_GRAPH + "SELECT category, distance AS cycle_length FROM ancestors WHERE category = ancestor"
)

CATEGORY_DEPTH_SQL = _with(
    CATEGORY_GRAPH
    + """
SELECT category, distance AS depth FROM ancestors WHERE ancestor = 'Top_level_topics' AND category <> 'Top_level_topics'
UNION ALL SELECT 'Top_level_topics', 0
"""
)

DEEP_CATEGORY_SIZES_SQL = _with(
    CATEGORY_GRAPH
    + """
, deep AS (
  SELECT cl_to AS category, cl_from FROM categorylinks
  UNION SELECT a.ancestor, c.cl_from FROM categorylinks c JOIN ancestors a ON a.category = c.cl_to
)
SELECT d.category, count(DISTINCT d.cl_from)::BIGINT AS deep_size, coalesce(max(z.size), 0)::BIGINT AS direct_size
FROM deep d LEFT JOIN category_size z USING (category) GROUP BY d.category
"""
)

CATEGORY_SUGGESTIONS_SQL = _with("""
, member AS (SELECT * FROM categorylinks WHERE cl_to <> ''),
linked AS (SELECT l.pl_from AS a, t.page_id AS b FROM pagelinks l JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title),
pair AS (SELECT a, b FROM linked WHERE a <> b UNION SELECT b, a FROM linked WHERE a <> b),
member_size AS (SELECT cl_to, count(*) AS size FROM member GROUP BY cl_to),
shared AS (SELECT p.a AS page_id, m.cl_to, count(*) AS n_neighbours FROM pair p JOIN member m ON m.cl_from = p.b
           WHERE p.a NOT IN (SELECT cl_from FROM member) GROUP BY 1, 2),
scored AS (SELECT page_id, cl_to AS category, n_neighbours, n_neighbours * ln((SELECT count(*) FROM page) / size) AS score
           FROM shared JOIN member_size USING (cl_to))
SELECT page_id, position, category, n_neighbours, score
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY score DESC, category) AS position FROM scored) WHERE position <= 3
""")

MISSED_LOOKUP_CAUSES_SQL = f"""
WITH missed AS (SELECT category, count(*) AS n_requests FROM ({LOOKUP_CATEGORY_REQUESTS_SQL}) WHERE NOT found GROUP BY category),
sizes AS ({CATEGORY_SIZES_SQL}),
named AS (SELECT *, lower(trim(replace(nfc_normalize(category), ' ', '_'), '_')) AS plain FROM sizes),
asked AS (SELECT *, lower(trim(replace(nfc_normalize(category), ' ', '_'), '_')) AS plain FROM missed),
meant AS (SELECT a.category, a.n_requests, (SELECT n.category FROM named n WHERE n.plain = a.plain AND n.plain <> ''
                                            ORDER BY n.size DESC, n.category LIMIT 1) AS meant_category FROM asked a)
SELECT m.category, n_requests, CASE WHEN meant_category IS NULL THEN 'unknown' WHEN r.category IS NOT NULL THEN 'spelling'
       WHEN w.category IS NOT NULL THEN 'outside_ranking' ELSE 'unscored' END AS cause, meant_category, w.page_id, w.page_outdatedness
FROM meant m LEFT JOIN ({CATEGORY_OUTDATED_ALL_SQL}) w ON w.category = m.meant_category
     LEFT JOIN ({CATEGORY_OUTDATED_SQL}) r ON r.category = m.meant_category
"""

QUERIES: dict[str, str] = {
    "category_suggestions": CATEGORY_SUGGESTIONS_SQL,
    "missed_lookup_causes": MISSED_LOOKUP_CAUSES_SQL,
    "conform_pages": CONFORM_PAGES_SQL,
    "parse_touched": PARSE_TOUCHED_SQL,
    "page_key_violations": PAGE_KEY_VIOLATIONS_SQL,
    "future_touched_pages": FUTURE_TOUCHED_PAGES_SQL,
    "stage_page_snapshot": STAGE_PAGE_SNAPSHOT_SQL,
    "merge_pages": MERGED_PAGES_SQL,
    "merge_pagelinks": MERGED_PAGELINKS_SQL,
    "merge_categorylinks": MERGED_CATEGORYLINKS_SQL,
    "find_orphan_pagelinks": FIND_ORPHAN_PAGELINKS_SQL,
    "find_orphan_categorylinks": FIND_ORPHAN_CATEGORYLINKS_SQL,
    "orphan_source_summary": ORPHAN_SOURCE_SUMMARY_SQL,
    "load_snapshot_audit": LOAD_SNAPSHOT_AUDIT_SQL,
    "page_changes_by_snapshot": PAGE_CHANGES_SQL,
    "renamed_pages": RENAMED_PAGES_SQL,
    "id_title_conflicts": ID_TITLE_CONFLICTS_SQL,
    "link_changes_by_snapshot": LINK_CHANGES_SQL,
    "category_membership_changes": MEMBERSHIP_CHANGES_SQL,
    "page_outdatedness": PAGE_OUTDATEDNESS_SQL,
    "page_outdatedness_target_newer": PAGE_OUTDATEDNESS_TARGET_NEWER_SQL,
    "category_outdated": CATEGORY_OUTDATED_SQL,
    "monthly_refresh": MONTHLY_REFRESH_SQL,
    "category_outdated_all_categories": CATEGORY_OUTDATED_ALL_SQL,
    "category_outdated_ties_all": CATEGORY_OUTDATED_TIES_SQL,
    "category_outdated_target_newer": CATEGORY_OUTDATED_TARGET_NEWER_SQL,
    "outdatedness_by_snapshot": OUTDATEDNESS_BY_SNAPSHOT_SQL,
    "category_winner_history": CATEGORY_WINNER_HISTORY_SQL,
    "refresh_from_new_dump": SCORE_CHANGES_SQL,
    "maintain_warehouse": TABLE_SIZES_SQL,
    "link_gaps": LINK_GAPS_SQL,
    "rank_in_category": RANK_IN_CATEGORY_SQL,
    "category_sizes": CATEGORY_SIZES_SQL,
    "largest_categories": LARGEST_CATEGORIES_SQL,
    "most_outdated_pages": MOST_OUTDATED_PAGES_SQL,
    "outdatedness_by_namespace": OUTDATEDNESS_BY_NAMESPACE_SQL,
    "outdatedness_evidence": OUTDATEDNESS_EVIDENCE_SQL,
    "category_members": CATEGORY_MEMBERS_SQL,
    "wanted_pages": WANTED_PAGES_SQL,
    "page_in_degree": PAGE_IN_DEGREE_SQL,
    "page_out_degree": PAGE_OUT_DEGREE_SQL,
    "self_links": SELF_LINKS_SQL,
    "unreferenced_pages": UNREFERENCED_PAGES_SQL,
    "cross_namespace_links": CROSS_NAMESPACE_LINKS_SQL,
    "link_target_skew": LINK_TARGET_SKEW_SQL,
    "category_ancestors": CATEGORY_ANCESTORS_SQL,
    "category_depth": CATEGORY_DEPTH_SQL,
    "category_cycles": CATEGORY_CYCLES_SQL,
    "deep_category_sizes": DEEP_CATEGORY_SIZES_SQL,
    "api_request_dedup": API_REQUEST_DEDUP_SQL,
    "api_request_volume": API_REQUEST_VOLUME_SQL,
    "lookup_category": LOOKUP_CATEGORY_SQL,
    "lookup_category_requests": LOOKUP_CATEGORY_REQUESTS_SQL,
    "popular_lookups": POPULAR_LOOKUPS_SQL,
    "lookup_hit_rate_daily": LOOKUP_HIT_RATE_DAILY_SQL,
}
