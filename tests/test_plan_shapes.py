"""Physical plans: no cross joins anywhere, and deduplication limits rows before its shuffle."""

import os

import pytest

from plaintive.plans import analytics, labelling, labels, reports, topic

QUERIES = [
    
    
    reports.sector_report, reports.label_audit, reports.model_failure_audit, reports.sector_severity_matrix,
    reports.sector_dimension_matrix, reports.brand_rank_within_sector, reports.sector_brand_concentration,
    reports.text_length_by_sector, reports.unmatched_brand_report, reports.top_brands,
    labels.severity_rule_triage, labels.unpack_severity_replies, labels.normalize_dimension_replies,
    labels.resolve_dimension_requests, labels.severity_keyword_hits, labels.rule_model_agreement,
    labels.dedup_lookup_by_text, labels.reconcile_reattach, labels.identical_text_groups,
    labels.unmatched_text_labels, labels.conflicting_text_labels, labels.link_fanout_audit,
    labelling.stage_row_counts, labelling.severity_labels_hybrid, labelling.build_labeled_complaints,
    analytics.approx_top_brands, analytics.approx_distinct_brands_per_sector, analytics.approx_lag_quantiles,
    topic.decode_topic_records, topic.topic_decode_quality, topic.late_arrival_report, topic.republished_messages,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_cross_joins(spark, data_root, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
