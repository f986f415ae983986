"""Tests for Arrow batch size limits and the executor-side dependencies of task code."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from optionledger.llm.batches import slice_batches
from optionledger.llm.language import LanguageModel
from optionledger.llm.neighbours import _search_shard
from optionledger.llm.pieces import PieceModel
from optionledger.llm.quality_features import featurise


def test_slices_preserve_rows_in_order_and_only_single_rows_exceed_limit():
    texts = ["x" * length for length in [10] * 50 + [5000] + [0, 90] * 20]
    slices = list(
        slice_batches([pa.array(texts), pa.array([], pa.string())], limit=200)
    )
    assert [text for batch in slices for text in batch.tolist()] == texts
    assert all(0 < batch.nbytes <= 200 or len(batch) == 1 for batch in slices)


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['optionledger'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([LanguageModel, PieceModel, featurise, _search_shard])
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=60
    )
