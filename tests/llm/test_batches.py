import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from aerostrata.llm.batches import BATCH_BYTES, map_column, ship_library, split_batch


def test_split_batch_splits_by_byte_size_at_row_boundaries():
    texts = ["x" * (BATCH_BYTES // 3)] * 7 + [None, "y" * (2 * BATCH_BYTES), ""]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batch(pa.record_batch({"text": texts}), "text")
    ]
    assert sum(batches, []) == texts
    assert [len(batch) for batch in batches] == [3, 3, 2, 2]


def test_map_column_preserves_other_columns_of_any_name_or_type(spark):
    df = spark.sql(
        "SELECT 'abc' AS Text, 1 AS twin, map('k', 2) AS twin, NULL AS `a.b`, 'old' AS LENGTH"
    )
    result = map_column(
        df, "text", lambda texts: [pc.utf8_length(texts)], "length long"
    )
    assert result.columns == ["Text", "twin", "twin", "a.b", "length"]
    assert tuple(result.first()) == ("abc", 1, {"k": 2}, None, 3)


def test_operators_are_importable_from_shipped_archive(spark, tmp_path):
    ship_library(spark)
    (archive,) = Path(spark.conf.get("spark.checkpoint.dir")).glob("*.zip")
    script = "import sys; sys.path.insert(0, sys.argv[1]); import aerostrata.llm.suffix_array as s; print(s.__file__)"
    module_path = subprocess.check_output(
        [sys.executable, "-c", script, archive], cwd=tmp_path, text=True
    )
    assert module_path.startswith(str(archive))
