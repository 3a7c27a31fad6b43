"""Car parks as places, and their free lots in rain. All places and counts are made up."""

import math
import random

import pytest

from lotline import schemas
from lotline.operators import places
from lotline.session import shared_dir

from .builders import t

AT = t("2024-03-25 03:00")


def test_nearest_free_equals_brute_force(spark):
    shared_dir(spark)
    rng = random.Random(5)
    spots = {f"P{n:03}": (rng.gauss(9000, 50), rng.gauss(9000, 50)) for n in range(60)}  # a dense town
    spots |= {f"Q{n:03}": (rng.uniform(1, 90_000), rng.uniform(1, 90_000)) for n in range(40)}
    spots |= {"R1": spots["P001"], "R2": spots["P001"], "S ": (5.0, 5.0)}  # one spot; an id with a space
    lots = {c: rng.choice([0, 0, 7]) for c in spots} | {"R1": 1, "S ": 2}
    dimension = [(c, "", y, x, 1) for c, (x, y) in spots.items()] + [("Z", "", 0.0, 9000.0, 1), (None, "", 1.0, 1.0, 1), ("N", "", None, 1.0, 1)]
    board = [(0, c.strip(), "C", AT, n, 9) for c, n in lots.items()] + [(1, "R2", "C", AT, 3, 9), (0, "P000", "Y", AT, 50, 9), (0, "Z", "C", AT, 5, 9)]
    lots["R2"] += 3
    got = places.nearest_free(spark.createDataFrame(dimension, schemas.CARPARK_DIMENSION),
                              spark.createDataFrame(board, schemas.LATEST_AVAILABILITY)).collect()
    want = set()
    for c, at in spots.items():
        near = sorted((math.dist(at, spots[o]), o) for o in spots if o != c and lots[o] > 0)[:3]
        want |= {(c, n + 1, o, round(d, 6), lots[o]) for n, (d, o) in enumerate(near)}
    assert {(r.carpark_id, r.place_rank, r.nearby_id, round(r.distance_m, 6), r.lots_available) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("k, different", [(4, 30), (5, 3)])
def test_usage_groups_are_settled(spark, k, different):
    shared_dir(spark)
    rng = random.Random(k)
    profiles = [[min(1.0, max(0.0, rng.gauss(n % 5 / 5, 0.1))) for _ in range(24)] for n in range(different)]
    of = {f"C{n}": profiles[n % different] for n in range(2 * different)}
    rows = [(c, t(f"2024-03-{day} {h:02}:00"), 1, r + d) for c, p in of.items() for h, r in enumerate(p) for day, d in (("25", 0.1), ("26", -0.1))]
    rows += [("gap", t("2024-03-25 03:00"), 1, 0.5), (None, t("2024-03-25 03:00"), 1, 0.5), ("C0", t("2024-03-27 03:00"), 0, None)]
    found = {r.carpark_id: r for r in places.usage_groups(
        spark.createDataFrame(rows, "carpark_id string, hour_start timestamp_ntz, readings long, occupancy_rate double"), k).collect()}
    assert set(found) == {*of, "gap"} and found["gap"].mean_rate is None and found["gap"].usage_group is None
    groups = {g: [p for c, p in of.items() if found[c].usage_group == g] for g in range(k)}
    assert sum(map(bool, groups.values())) == min(k, different)
    centres = {g: [sum(v) / len(v) for v in zip(*ps)] for g, ps in groups.items() if ps}
    for n, (c, p) in enumerate(of.items()):
        own = math.dist(p, centres[found[c].usage_group])
        assert min(math.dist(p, v) for v in centres.values()) >= 0.99 * own - 1e-9
        assert found[c].mean_rate == pytest.approx(sum(p) / 24)
        assert found[c].usage_group == found[f"C{n % different}"].usage_group
