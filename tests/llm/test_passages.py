"""How windows of repeated passages are dealt out, over several slices of a task."""

from collections import Counter

import numpy as np
import pytest

from seasonvar.llm.passages import _PLACE_NAMES, _known_apart

PARTS = 16


def dealt(slices, remembered):
    """(part, window, row, start) of everything sent; the window is None for places sent by row."""
    told, sent = np.zeros((remembered, 3), dtype=np.uint64), []
    for keys, rows, starts in slices:
        for batch in _known_apart(keys, rows, starts, told, PARTS):
            for part, windows, own, places in zip(*(batch[n].to_pylist() for n in _PLACE_NAMES), strict=True):
                windows = np.frombuffer(windows, "<u8").reshape(-1, 2)[:, 0].tolist()
                own, places = np.frombuffer(own, "<i8").tolist(), np.frombuffer(places, "<i4").tolist()
                sent += zip([part] * len(own), windows or [None] * len(own), own, places, strict=True)
    return sent


def made_up_slices(hot):
    """Two hundred slices of random windows from a small pool; a third of all places hold one window."""
    draw = np.random.default_rng(4)
    for n in range(200):
        keys = np.repeat(draw.integers(1, 9000, 30).astype(np.uint64)[:, None], 2, axis=1)
        keys[:10] = hot
        yield keys, np.arange(30, dtype=np.int64) + 30 * n, np.full(30, n, dtype="<i4")


@pytest.mark.parametrize("remembered", [1, 7, 1 << 14])
def test_every_repeated_window_is_found_however_little_is_remembered(remembered):
    slices = list(made_up_slices(hot=5))
    sent = dealt(slices, remembered)
    copies = Counter(window for _, window, _, _ in sent if window is not None)
    found = [row for _, window, row, start in sent if window is None or (copies[window] > 1 and start >= 0)]
    counts = Counter(key for keys, _, _ in slices for key in keys[:, 0].tolist())
    repeated = [row for keys, rows, _ in slices for key, row in zip(keys[:, 0].tolist(), rows.tolist(), strict=True) if counts[key] > 1]
    assert sorted(found) == sorted(repeated)


def test_a_very_common_window_is_spread_over_all_parts():
    sent = dealt(made_up_slices(hot=5), 1 << 14)
    assert sum(window == 5 for _, window, _, _ in sent) == 1
    by_row = Counter(part for part, window, _, _ in sent if window is None)
    assert len(by_row) == PARTS
    assert max(by_row.values()) < 2 * sum(by_row.values()) / PARTS
