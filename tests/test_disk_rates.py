"""Disk rates from counters that arrive in several micro-batches."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest

from clickgraph.streaming.disk_rates import advance_counters

# time_s, read_sectors, write_sectors in arrival order: a copy, a straggler, a missing
# counter and a reset among them.
SAMPLES = [(0, 10, 5), (3, 16, 5), (3, 16, 5), (6, 22, 11), (4, 18, 7), (9, None, 17), (12, 40, 23), (15, 3, 29), (18, 9, 35)]
RATES = [(0, 0, 0), (3, 1024, 0), (6, 1024, 1024), (9, None, 1024), (12, None, 1024), (15, None, None), (18, 1024, 1024)]


@pytest.mark.parametrize("size", [1, 2, 4, 9])
def test_rates_do_not_depend_on_batches(size):
    state, got = SimpleNamespace(exists=False, get=None), []

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    rows = pd.DataFrame(SAMPLES, columns=["time_s", "read_sectors", "write_sectors"])
    rows["received_at"] = range(len(rows))
    for i in range(0, len(rows), size):
        for out in advance_counters(("run", "sda"), iter([rows[i:i + size]]), state):
            got += [tuple(None if pd.isna(v) else int(v) for v in r) for r in out.iloc[:, 2:].itertuples(index=False)]
    assert got == RATES
