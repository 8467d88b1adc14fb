"""Every report against its DuckDB reference SQL, on the sf0.01 tables and the odd tables.

The odd tables repeat a (namespace, title) after merging, so every report over
the merged state must refuse to run there; the others must still match.
"""

from __future__ import annotations

import pytest
from compare import diff, duck, duck_rows, spark_rows

from linkgraph.operators.merge import KeyViolation
from linkgraph.plans import jobs
from linkgraph.plans import reference_sql as R
from linkgraph.plans.warehouse import clear_cache

JOBS = {
    "category_suggestions": jobs.category_suggestions,
    "missed_lookup_causes": jobs.missed_lookup_causes,
    "conform_pages": jobs.conform_pages,
    "parse_touched": jobs.parse_touched_times,
    "page_key_violations": jobs.page_key_violations,
    "future_touched_pages": jobs.future_touched_pages,
    "stage_page_snapshot": jobs.staged_page_snapshots,
    "merge_pages": jobs.merged_pages,
    "merge_pagelinks": jobs.merged_pagelinks,
    "merge_categorylinks": jobs.merged_categorylinks,
    "find_orphan_pagelinks": jobs.orphan_pagelinks,
    "find_orphan_categorylinks": jobs.orphan_categorylinks,
    "orphan_source_summary": jobs.orphan_sources,
    "load_snapshot_audit": jobs.load_audit,
    "page_changes_by_snapshot": jobs.page_changes,
    "renamed_pages": jobs.renamed_pages,
    "id_title_conflicts": jobs.id_title_conflicts,
    "link_changes_by_snapshot": jobs.link_changes,
    "category_membership_changes": jobs.membership_changes,
    "page_outdatedness": jobs.page_outdatedness,
    "page_outdatedness_target_newer": jobs.page_outdatedness_target_newer,
    "category_outdated": jobs.category_outdated,
    "monthly_refresh": jobs.monthly_refresh,
    "category_outdated_all_categories": jobs.category_outdated_all,
    "category_outdated_ties_all": jobs.category_outdated_ties,
    "category_outdated_target_newer": jobs.category_outdated_target_newer,
    "outdatedness_by_snapshot": jobs.outdatedness_by_snapshot,
    "category_winner_history": jobs.category_winner_history,
    "refresh_from_new_dump": jobs.refresh_from_new_dump,
    "maintain_warehouse": jobs.maintained_warehouse,
    "link_gaps": jobs.link_gaps,
    "rank_in_category": jobs.rank_in_category,
    "category_sizes": jobs.category_sizes,
    "largest_categories": jobs.largest_categories,
    "most_outdated_pages": jobs.most_outdated_pages,
    "outdatedness_by_namespace": jobs.outdatedness_by_namespace,
    "outdatedness_evidence": jobs.outdatedness_evidence,
    "category_members": jobs.category_members,
    "wanted_pages": jobs.wanted_pages,
    "page_in_degree": jobs.page_in_degree,
    "page_out_degree": jobs.page_out_degree,
    "self_links": jobs.self_links,
    "unreferenced_pages": jobs.unreferenced_pages,
    "cross_namespace_links": jobs.cross_namespace_links,
    "link_target_skew": jobs.link_target_skew,
    "category_ancestors": jobs.category_ancestors,
    "category_depth": jobs.category_depth,
    "category_cycles": jobs.category_cycles,
    "deep_category_sizes": jobs.deep_category_sizes,
    "api_request_dedup": jobs.api_request_dedup,
    "api_request_volume": jobs.api_request_volume,
    "lookup_category": jobs.lookup_category,
    "lookup_category_requests": jobs.lookup_category_requests,
    "popular_lookups": jobs.popular_lookups,
    "lookup_hit_rate_daily": jobs.lookup_hit_rate_daily,
}
MERGE_FREE = {
    "conform_pages", "parse_touched", "page_key_violations", "future_touched_pages", "stage_page_snapshot",
    "link_changes_by_snapshot", "category_membership_changes", "api_request_dedup", "api_request_volume",
}


def test_every_reference_query_has_a_job():
    assert set(R.QUERIES) == set(JOBS)


@pytest.fixture(scope="module")
def duck01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(R.QUERIES))
def test_matches_reference_sql(spark, sf01, duck01, name):
    got = spark_rows(JOBS[name](spark, sf01))
    want = duck_rows(duck01, R.QUERIES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(MERGE_FREE))
def test_odd_tables_match_reference_sql(spark, odd, name):
    got = spark_rows(JOBS[name](spark, odd))
    want = duck_rows(duck(odd), R.QUERIES[name])
    assert got == want, diff(got, want)


def test_odd_tables_refuse_a_repeated_title(spark, odd):
    clear_cache()
    with pytest.raises(KeyViolation):
        jobs.merged_pages(spark, odd).collect()
