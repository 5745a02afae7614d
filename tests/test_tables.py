"""Input scans and where published tables go."""

from __future__ import annotations

import os

from treadmark import schemas
from treadmark.sources.tables import Tables


def test_namespace_keeps_trial_tables_apart(spark, sf001):
    regular = Tables(spark, sf001)
    trial = Tables(spark, sf001, namespace="trial")
    assert regular.output_path("store_summary_data") != trial.output_path("store_summary_data")
    # Overriding an input keeps the namespace, so a staged run still publishes apart.
    staged = trial.with_overrides(org_units=regular.org_units.where("false"))
    assert staged.output_path("x") == trial.output_path("x")
    assert staged.org_units.count() == 0 and trial.org_units.count() > 0


def test_inputs_are_read_with_declared_types(spark, sf001):
    tables = Tables(spark, sf001)
    assert tables.txn_lines.schema == schemas.TXN_LINES
    assert os.path.basename(tables.root.rstrip("/")) == "sf0.01"
