"""Each job with a reference SQL statement returns the same rows as DuckDB, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from support import assert_same_rows, duck_for, tables_root
from tessera.plans import evaluation as ev
from tessera.plans import images as img
from tessera.plans import manifests as man
from tessera.plans import tabular as tab
from tessera.plans import text as txt

CASES = [
    (ev.evaluate_binary, ev.EVALUATE_BINARY_SQL),
    (ev.roc_curve, ev.ROC_CURVE_SQL),
    (ev.roc_curve_per_class, ev.ROC_CURVE_PER_CLASS_SQL),
    (ev.choose_cutoff, ev.CHOOSE_CUTOFF_SQL),
    (ev.run_metric_trends, ev.RUN_METRIC_TRENDS_SQL),
    (ev.area_under_roc, ev.AREA_UNDER_ROC_SQL),
    (ev.area_under_pr, ev.AREA_UNDER_PR_SQL),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL),
    (ev.evaluate_multiclass, ev.EVALUATE_MULTICLASS_SQL),
    (ev.evaluate_regression, ev.EVALUATE_REGRESSION_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (ev.decode_labels, ev.DECODE_LABELS_SQL),
    (ev.predict_threshold, ev.PREDICT_THRESHOLD_SQL),
    (ev.final_metrics, ev.FINAL_METRICS_SQL),
    (ev.metric_lookup, ev.METRIC_LOOKUP_SQL),
    (ev.challenger_gate, ev.CHALLENGER_GATE_SQL),
    (ev.threshold_gate, ev.THRESHOLD_GATE_SQL),
    (ev.model_leaderboard, ev.MODEL_LEADERBOARD_SQL),
    (tab.session_features, tab.SESSION_FEATURES_SQL),
    (tab.date_split, tab.DATE_SPLIT_SQL),
    (tab.sharded_scan, tab.SHARDED_SCAN_SQL),
    (tab.query_to_table, tab.QUERY_TO_TABLE_SQL),
    (tab.predict_table, tab.PREDICT_TABLE_SQL),
    (tab.score_saved_model, tab.SCORE_SAVED_MODEL_SQL),
    (tab.evaluate_relation, tab.EVALUATE_RELATION_SQL),
    (tab.fraction_split, tab.FRACTION_SPLIT_SQL),
    (tab.seeded_shuffle, tab.SEEDED_SHUFFLE_SQL),
    (tab.assign_batches, tab.ASSIGN_BATCHES_SQL),
    (tab.repeat_epochs, tab.REPEAT_EPOCHS_SQL),
    (tab.export_csv, tab.EXPORT_CSV_SQL),
    (tab.export_formats, tab.EXPORT_FORMATS_SQL),
    (tab.import_tabular, tab.IMPORT_TABULAR_SQL),
    (tab.metrics_store, tab.METRICS_STORE_SQL),
    (man.primary_label, man.PRIMARY_LABEL_SQL),
    (man.index_labels, man.INDEX_LABELS_SQL),
    (man.one_hot_labels, man.ONE_HOT_LABELS_SQL),
    (man.head_per_file, man.HEAD_PER_FILE_SQL),
    (man.predefined_split, man.PREDEFINED_SPLIT_SQL),
    (man.import_class_manifest, man.IMPORT_CLASS_MANIFEST_SQL),
    (man.import_box_manifest, man.IMPORT_BOX_MANIFEST_SQL),
    (man.import_mask_manifest, man.IMPORT_MASK_MANIFEST_SQL),
    (man.load_content, man.LOAD_CONTENT_SQL),
    (man.assemble_examples, man.ASSEMBLE_EXAMPLES_SQL),
    (man.write_manifest, man.WRITE_MANIFEST_SQL),
    (man.mask_vocabulary, man.MASK_VOCABULARY_SQL),
    (man.label_balance, man.LABEL_BALANCE_SQL),
    (man.box_label_summary, man.BOX_LABEL_SUMMARY_SQL),
    (txt.tokenize_text, txt.TOKENIZE_TEXT_SQL),
    (txt.build_vocabulary, txt.BUILD_VOCABULARY_SQL),
    (txt.encode_sequences, txt.ENCODE_SEQUENCES_SQL),
    (ev.evaluate_segments, ev.EVALUATE_SEGMENTS_SQL),
    (img.annotator_agreement, img.ANNOTATOR_AGREEMENT_SQL),
    (img.file_split, img.FILE_SPLIT_SQL),
    (img.explode_annotators, img.EXPLODE_ANNOTATORS_SQL),
    (img.stretch_to_uint8, img.STRETCH_TO_UINT8_SQL),
    (img.classes_to_colors, img.CLASSES_TO_COLORS_SQL),
    (img.duplicate_masks, img.DUPLICATE_MASKS_SQL),
    (img.build_mask_annotations, img.BUILD_MASK_ANNOTATIONS_SQL),
]


_DUCKS = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(tables_root(), folder)
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(tables)
    assert_same_rows(job(spark, tables), _DUCKS[folder], sql)
