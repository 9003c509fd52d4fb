"""Each job equals its expected-result SQL (run by DuckDB) on the small and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same, duck

STREAMS = [
    ("keyed_jobs", "keyed_diff_chained", "KEYED_DIFF_SQL"),
    ("stream_jobs", "keyed_diff_stream", "KEYED_DIFF_STREAM_SQL"),
    ("stream_jobs", "keyed_diff_resume", "KEYED_DIFF_STREAM_SQL"),
    ("stream_jobs", "state_upgrade_retype", "KEYED_DIFF_STREAM_SQL"),
    ("stream_jobs", "checkpoint_state_read", "LATEST_RECORD_PER_KEY_SQL"),
    ("stream_jobs", "latest_by_key_stream", "LATEST_RECORD_PER_KEY_SQL"),
    ("stream_jobs", "with_previous_stream", "WITH_PREVIOUS_STREAM_SQL"),
    ("stream_jobs", "change_feed_stream", "CHANGE_FEED_STREAM_SQL"),
    ("stream_jobs", "user_steps_stream", "USER_STEPS_STREAM_SQL"),
    ("stream_jobs", "order_violations_stream", "ORDER_VIOLATIONS_STREAM_SQL"),
    ("stream_jobs", "record_log_ingest_stream", "RECORD_LOG_INGEST_STREAM_SQL"),
    ("stream_jobs", "unify_versions_stream", "UNIFY_VERSIONS_STREAM_SQL"),
    ("stream_jobs", "state_migrate_resume", "KEYED_DIFF_AFTER_CUT_SQL"),
    ("stream_jobs", "state_upgrade_add_field", "STATE_AFTER_ADD_FIELD_SQL"),
    ("stream_jobs", "state_upgrade_drop_field", "STATE_AFTER_DROP_FIELD_SQL"),
]


def _check(spark, base_dir, mod, fn, const):
    m = importlib.import_module(f"keyflux.plans.{mod}")
    assert_same(getattr(m, fn)(spark, base_dir), duck(base_dir), getattr(m, const))


@pytest.mark.parametrize("mod,fn,const", STREAMS, ids=[s[1] for s in STREAMS])
def test_stream_job_matches_sql(spark, odd_dir, mod, fn, const):
    _check(spark, odd_dir, mod, fn, const)
