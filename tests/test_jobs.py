"""Household, utility and prospect jobs against the SQL beside them, on the
smallest scale and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from audiencekit.plans import households as H
from audiencekit.plans import prospects as P
from audiencekit.plans import utilities as U
from audiencekit.streaming import jobs as S
from tests.oracle import assert_same

CASES = [
    (H.scored_at_time_parts, H.SCORED_AT_TIME_PARTS_SQL),
    (H.score_expiry, H.SCORE_EXPIRY_SQL),
    (H.score_epoch_seconds, H.SCORE_EPOCH_SECONDS_SQL),
    (H.household_score_rank, H.HOUSEHOLD_SCORE_RANK_SQL),
    (H.household_score_dense_rank, H.HOUSEHOLD_SCORE_DENSE_RANK_SQL),
    (H.household_score_row_number, H.HOUSEHOLD_SCORE_ROW_NUMBER_SQL),
    (H.household_score_ntile, H.HOUSEHOLD_SCORE_NTILE_SQL),
    (H.household_decile_profile, H.HOUSEHOLD_DECILE_PROFILE_SQL),
    (H.household_score_percentiles, H.HOUSEHOLD_SCORE_PERCENTILES_SQL),
    (H.household_top_scores, H.HOUSEHOLD_TOP_SCORES_SQL),
    (H.household_latest_scores, H.HOUSEHOLD_LATEST_SCORES_SQL),
    (H.append_household_scores_with_ids, H.APPEND_HOUSEHOLD_SCORES_WITH_IDS_SQL),
    (U.zip_tdu_distinct_pairs, U.ZIP_TDU_DISTINCT_PAIRS_SQL),
    (U.zip_tdu_pair_audit, U.ZIP_TDU_PAIR_AUDIT_SQL),
    (U.zip_tdu_conflicts, U.ZIP_TDU_CONFLICTS_SQL),
    (U.resolve_zip_tdu, U.RESOLVE_ZIP_TDU_SQL),
    (U.zip_tdu_resolution_audit, U.ZIP_TDU_RESOLUTION_AUDIT_SQL),
    (U.zip_tdu_keep_first, U.ZIP_TDU_KEEP_FIRST_SQL),
    (U.zip_tdu_normalized_conflicts, U.ZIP_TDU_NORMALIZED_CONFLICTS_SQL),
    (P.prospect_latest_records, P.PROSPECT_LATEST_RECORDS_SQL),
    (P.prospect_key_audit, P.PROSPECT_KEY_AUDIT_SQL),
    (P.address_household_profile, P.ADDRESS_HOUSEHOLD_PROFILE_SQL),
    (P.prospect_exact_duplicates, P.PROSPECT_EXACT_DUPLICATES_SQL),
    (P.prospect_household_member_number, P.PROSPECT_HOUSEHOLD_MEMBER_NUMBER_SQL),
    (P.prospect_email_domain, P.PROSPECT_EMAIL_DOMAIN_SQL),
    (P.email_domain_counts, P.EMAIL_DOMAIN_COUNTS_SQL),
    (P.split_contracted_address, P.SPLIT_CONTRACTED_ADDRESS_SQL),
    (P.prospect_text_profile, P.PROSPECT_TEXT_PROFILE_SQL),
    (P.address_pattern_search, P.ADDRESS_PATTERN_SEARCH_SQL),
    (P.parse_adult_counts, P.PARSE_ADULT_COUNTS_SQL),
    (P.prospect_age, P.PROSPECT_AGE_SQL),
    (P.recent_prospect_updates, P.RECENT_PROSPECT_UPDATES_SQL),
    (P.clean_prospect_names, P.CLEAN_PROSPECT_NAMES_SQL),
    (S.stream_prospect_upsert, P.PROSPECT_LATEST_RECORDS_SQL),
    (S.stream_household_score_upsert, H.HOUSEHOLD_LATEST_SCORES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), d, sql)


def test_random_preview(spark, data_root):
    d = f"{data_root}/odd"
    a = U.zip_tdu_random_preview(spark, d).collect()
    b = U.zip_tdu_random_preview(spark, d).collect()
    assert len(a) == 100
    assert sorted((r.zip or "", r.tdu or "", r.rand_seeded) for r in a) == \
        sorted((r.zip or "", r.tdu or "", r.rand_seeded) for r in b)


def test_approx_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    scores = sorted(r.score for r in spark.read.parquet(f"{d}/household_scores.parquet").collect()
                    if r.score is not None)
    n = len(scores)
    for r in H.approx_household_score_quantiles(spark, d).collect():
        k = -(-int(round(r.p * n * 1000)) // 1000)
        lo, hi = max(0, k - 1 - int(0.01 * n)), min(n - 1, k - 1 + int(0.01 * n))
        assert scores[lo] <= r.approx_score <= scores[hi]


def test_approx_quantiles_without_scores(spark, scratch):
    import os

    d = os.path.join(scratch, "tables")
    spark.createDataFrame([(1, None, 5), (2, None, 6)], "hh_key long, score double, scored_at_ms long") \
        .write.parquet(f"{d}/household_scores.parquet")
    got = H.approx_household_score_quantiles(spark, d).collect()
    assert [r.p for r in got] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(r.approx_score is None for r in got)
    pct = {r.method: r.value for r in H.household_score_percentiles(spark, d).collect()}
    assert pct == {"cont": None, "disc": None}
    prof = H.household_decile_profile(spark, d).collect()
    assert [(r.decile, r.min_score, r.max_score, r.row_count) for r in prof] == [(1, None, None, 1), (2, None, None, 1)]
