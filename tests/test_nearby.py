"""Similar strings and nearest points against a comparison of all pairs."""

import random

import pytest

from lakezones.operators.nearby import nearest_points, similar_strings
from lakezones.plans import nearby
from tests.oracle import assert_same_bag, duck_rows

CITIES = """
WITH readings AS (
  SELECT geolocation_zip_code_prefix AS zip, upper(trim(geolocation_state)) AS state,
         regexp_replace(trim(lower(geolocation_city)), ' +', ' ', 'g') AS city, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM geolocation) GROUP BY ALL
)
SELECT DISTINCT true, state, city FROM (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY zip, state ORDER BY n DESC, city) = 1)
UNION ALL
SELECT DISTINCT false, upper(trim(customer_state)), regexp_replace(trim(lower(customer_city)), ' +', ' ', 'g')
FROM customers WHERE customer_state IS NOT NULL
"""


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_similar_strings_are_all_found(spark, most):
    rng = random.Random(most)
    words = [["".join(rng.choices("abã ", k=rng.randrange(7))) for _ in range(60)] for _ in range(2)]
    sides = [[(rng.choice("xy"), w) for w in side] + [(None, "ab"), ("x", None)] for side in words]
    left, right = (spark.createDataFrame(side, "g string, t string") for side in sides)
    found = {tuple(r) for r in similar_strings(left, right, "g", "t", most).collect()}
    pairs = {(g, a, b, edits(a, b)) for g, a in sides[0] for h, b in sides[1] if g and g == h and None not in (a, b)}
    assert found == {p for p in pairs if p[3] <= most}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_spellings(spark, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    rows = duck_rows(root, CITIES)[1]
    known = {(s, c) for is_known, s, c in rows if is_known}
    expected = set()
    for state, city in {(s, c) for is_known, s, c in rows if not is_known} - known:
        near = [(edits(city, c), c) for s, c in known if s == state and abs(len(c) - len(city)) <= 2]
        best = min((n for n in near if n[0] <= 2), default=(None, None))
        expected.add((state, city, best[1], best[0]))
    found = [tuple(r) for r in nearby.city_spelling_matches(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(r[2] for r in found)


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_points_across_empty_areas(spark, k):
    """Crowded and empty areas, equal distances, and a place near a pole."""
    from math import asin, cos, radians, sin, sqrt

    rng = random.Random(k)
    points = [(f"p{i}", rng.choice([-10.0, 5.0]) + rng.random(), rng.choice([-60.0, 20.0]) + rng.random()) for i in range(60)]
    points += [(f"q{i}", 7.0, 7.0) for i in range(5)] + [("far", 80.0, 100.0)]
    places = [(i, rng.uniform(-30, 30), rng.uniform(-90, 90)) for i in range(40)] + [(90, 7.0, 7.0), (91, 89.0, -70.0)]

    def km(a, b, c, d):
        p, q = radians(a), radians(c)
        return 2 * 6371 * asin(sqrt(sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin((radians(d) - radians(b)) / 2) ** 2))

    frames = [spark.createDataFrame(rows, f"{name}, lat double, lng double") for rows, name in ((places, "place int"), (points, "point string"))]
    found = {(r.place, r["rank"]): (r.point, r.distance_km) for r in nearest_points(*frames, k).collect()}
    assert len(found) == k * len(places)
    for place, lat, lng in places:
        near = sorted((round(km(lat, lng, a, b), 6), p) for p, a, b in points)[:k]
        assert [(round(found[place, i + 1][1], 6), found[place, i + 1][0]) for i in range(k)] == near


def test_fewer_points_than_asked_for(spark):
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 50.0, 50.0)], "place int, lat double, lng double")
    points = spark.createDataFrame([("a", 0.0, 1.0)], "point string, lat double, lng double")
    assert sorted((r.place, r["rank"], r.point) for r in nearest_points(places, points, 3).collect()) == [(1, 1, "a"), (2, 1, "a")]
    assert nearest_points(places, points.limit(0), 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_sellers_match_reference_sql(spark, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    assert_same_bag(nearby.nearest_sellers(spark, root), root, nearby.NEAREST_SELLERS_SQL)
