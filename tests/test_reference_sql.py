"""Every query that SQL can state is compared with its reference SQL,
evaluated by DuckDB over the same tables."""

import pytest

from molarflow.plans import jobs, models, poses, records, storage, studies

from .compare import assert_same, duck_rows, spark_rows
from .conftest import data_dir

CASES = {
    "expected_study_files": (studies.expected_study_files,
                             studies.EXPECTED_STUDY_FILES_SQL),
    "missing_assets": (studies.missing_assets, studies.MISSING_ASSETS_SQL),
    "study_completeness": (studies.study_completeness,
                           studies.STUDY_COMPLETENESS_SQL),
    "site_storage": (studies.site_storage, studies.SITE_STORAGE_SQL),
    "largest_study_files": (studies.largest_study_files,
                            studies.LARGEST_STUDY_FILES_SQL),
    "split_object_uri": (storage.split_object_uri, storage.SPLIT_OBJECT_URI_SQL),
    "path_audit": (storage.path_audit, storage.PATH_AUDIT_SQL),
    "audit_summary": (storage.audit_summary, storage.AUDIT_SUMMARY_SQL),
    "preflight_audit_job": (storage.preflight_audit_job,
                            storage.PREFLIGHT_AUDIT_JOB_SQL),
    "inventory_gaps": (storage.inventory_gaps, storage.INVENTORY_GAPS_SQL),
    "storage_rollup": (storage.storage_rollup, storage.STORAGE_ROLLUP_SQL),
    "file_type_summary": (storage.file_type_summary,
                          storage.FILE_TYPE_SUMMARY_SQL),
    "duplicate_content": (storage.duplicate_content,
                          storage.DUPLICATE_CONTENT_SQL),
    "current_pose": (poses.current_pose, poses.CURRENT_POSE_SQL),
    "pose_as_of": (poses.pose_as_of, poses.POSE_AS_OF_SQL),
    "pose_history": (poses.pose_history, poses.POSE_HISTORY_SQL),
    "pose_event_quality": (poses.pose_event_quality,
                           poses.POSE_EVENT_QUALITY_SQL),
    "session_activity": (poses.session_activity, poses.SESSION_ACTIVITY_SQL),
    "feature_line_validation": (records.feature_line_validation,
                                records.FEATURE_LINE_VALIDATION_SQL),
    "run_status_report": (records.run_status_report,
                          records.RUN_STATUS_REPORT_SQL),
    "failure_reasons": (records.failure_reasons, records.FAILURE_REASONS_SQL),
    "features_upsert": (records.features_upsert, records.FEATURES_UPSERT_SQL),
    "results_upsert": (records.results_upsert, records.RESULTS_UPSERT_SQL),
    "stage_reconciliation": (records.stage_reconciliation,
                             records.STAGE_RECONCILIATION_SQL),
    "inference_resume": (records.inference_resume,
                         records.INFERENCE_RESUME_SQL),
    "reprocess_candidates": (records.reprocess_candidates,
                             records.REPROCESS_CANDIDATES_SQL),
    "inference_job": (jobs.inference_job, records.INFERENCE_JOB_SQL),
    "preprocess_job": (jobs.preprocess_job, records.PREPROCESS_JOB_SQL),
    "incremental_preprocess": (jobs.incremental_preprocess,
                               records.INCREMENTAL_PREPROCESS_SQL),
    "preprocess_then_infer": (jobs.preprocess_then_infer,
                              records.PREPROCESS_THEN_INFER_SQL),
    "stage_latency": (records.stage_latency, records.STAGE_LATENCY_SQL),
    "label_consensus": (models.label_consensus, models.LABEL_CONSENSUS_SQL),
    "result_history": (records.result_history, records.RESULT_HISTORY_SQL),
    "raw_ingest_daily": (records.raw_ingest_daily, records.RAW_INGEST_DAILY_SQL),
    "reader_agreement": (models.reader_agreement, models.READER_AGREEMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    tables = data_dir(folder)
    cols, expected = duck_rows(tables, sql)
    actual = spark_rows(query(spark, tables), cols)
    assert_same(actual, expected)
