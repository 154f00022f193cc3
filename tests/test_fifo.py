"""Ages of stock against a plain queue."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tidewater.operators import fifo

START = dt.datetime(2024, 1, 1)


def queue(moves):
    """Serve every departure from the oldest arrival; at the same time arrivals come first."""
    stock, found = defaultdict(deque), {}
    for key, at, change in sorted(moves, key=lambda m: (m[1], m[2] < 0)):
        if change > 0:
            lot = found.setdefault((key, at), [Decimal(0), Decimal(0), 0.0])
            lot[0] += change
            stock[key].append([at, change])
        while change < 0 and stock[key]:
            came, units = stock[key][0]
            taken = min(units, -change)
            change += taken
            found[key, came][1] += taken
            found[key, came][2] += float(taken) * (at - came).total_seconds() / 86400
            stock[key][0][1] -= taken
            if not stock[key][0][1]:
                stock[key].popleft()
    return found


@pytest.mark.parametrize("stretch", [fifo.STRETCH_UNITS, 7])
def test_arrivals_age_as_in_a_queue(spark, monkeypatch, stretch):
    monkeypatch.setattr(fifo, "STRETCH_UNITS", stretch)
    draw = random.Random(stretch)
    moves = [(draw.randint(1, 6), START + dt.timedelta(hours=draw.randint(0, 400)), Decimal(draw.randint(-90, 80)) / 8)
             for _ in range(900)]
    moves += [(9, START, Decimal(-5)), (9, START, Decimal(3)), (9, START + dt.timedelta(days=2), Decimal(4)), (10, START, Decimal(-1))]
    rows = spark.createDataFrame(moves, "item int, at timestamp_ntz, change decimal(24,3)").repartition(5)
    want = queue(moves)
    got = fifo.first_in_first_out(rows, "item").collect()
    assert len(got) == len(want)
    for r in got:
        received, used, days = want[r.item, r.received_at]
        assert (r.received, r.used, r.remaining) == (received, used, received - used)
        assert r.mean_days == (pytest.approx(days / float(used)) if used else None)
