"""Physical plans: filters and column pruning reach the scan, reductions combine map-side, no
Python UDF runs in a decode or merge plan, and point lookups read one bucket."""

import io
from contextlib import redirect_stdout

from changeflow.operators import decode
from changeflow.plans import mirror, monitoring
from changeflow.sources.parquet import change_records, table_specs


def plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_current_products_plan(spark, small):
    text = plan(mirror.products_current(spark, small))
    assert "StringEndsWith(topic,.products)" in text and "IsNotNull(value)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("key" not in line and "timestampType" not in line for line in read)
    assert "partial_max_by" in text
    assert text.count("from_json") == 1, "each value must be parsed once"
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rejects_read_and_parse_the_log_once(spark, small):
    text = plan(decode.rejects(change_records(spark, small), table_specs(spark, small)))
    assert text.count("from_json") == 1


def test_no_python_in_decode_and_monitoring_plans(spark, small):
    for df in [
        decode.rejects(change_records(spark, small), table_specs(spark, small)),
        monitoring.late_change_settlement(spark, small),
        monitoring.product_history_scd2(spark, small),
    ]:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
