"""PII detection and redaction. Documents are processed using only native column expressions.

Permissive patterns generate overlapping candidate spans (`candidates`), boosted trees score each span on its format
and context (`boosting`), and calibrated thresholds select the spans to redact (`detector`). When no annotated text
is available, the trees are trained on synthetic sentences (`examples`).
"""
