"""Tests for cell count serialization, multi-pass requests and cell lookups."""

import numpy as np
import pyarrow as pa
import pytest

from driftgauge.llm import cell_messages, contexts, mixing


@pytest.mark.parametrize("n_cells", [1, 30, 3000])
@pytest.mark.parametrize(
    "counts", [[0], [0, 1, 2], [254, 255, 256], [1 << 30], [0, 1, 1 << 40]]
)
def test_message_round_trip_preserves_counts(n_cells, counts):
    rng = np.random.default_rng(0)
    cells = np.unique(rng.integers(0, 4000, n_cells, np.uint64)) + np.uint64(1 << 60)
    counts = rng.choice(counts, len(cells))
    unpacked = cell_messages.unpack_request(cell_messages.pack_request(cells, counts))
    assert [array.tolist() for array in unpacked] == [cells.tolist(), counts.tolist()]

    is_requested = np.append(True, rng.random(len(cells) - 1) < 0.6)
    cells, branches = (
        cells[is_requested],
        mixing.branch_counts(cells, counts)[:, is_requested],
    )
    replies = cell_messages.pack_reply(cells, branches) * 2
    unpacked = cell_messages.unpack_replies(np.append(cells, cells + 4096), replies)
    assert unpacked.tolist() == np.tile(branches, 2).tolist()


@pytest.mark.parametrize("slot_bits", [10, 32, 57])
@pytest.mark.parametrize(
    "text", ["", " ".join(map(str, range(2000)))], ids=["empty", "long"]
)
def test_each_pass_builds_requests_only_for_its_owners(slot_bits, text):
    bucket = pa.table({"lot": [0], "text": [text], "learned": [True]})
    all_requests = contexts._build_requests(
        slot_bits, 23, range(23), bucket
    ).to_pylist()
    for owner in range(23):
        owner_requests = contexts._build_requests(
            slot_bits, 23, range(owner, owner + 1), bucket
        ).to_pylist()
        assert owner_requests == [
            request for request in all_requests if request["owner"] == owner
        ]


@pytest.mark.parametrize("bits", [8, 49, 50, 64])
def test_cell_sort_and_lookup_support_any_bit_width(bits):
    cells = np.random.default_rng(0).integers(0, 1 << bits, 20_000, np.uint64)
    assert cells[contexts.fast_argsort(cells)].tolist() == sorted(cells.tolist())
    unique_cells, indices = np.unique(cells, return_inverse=True)
    assert contexts.CellIndex(unique_cells).find(cells).tolist() == indices.tolist()
