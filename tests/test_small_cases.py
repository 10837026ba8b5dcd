"""One small case worked out by hand for each step between stored rows and the shop's screens."""

import datetime as dt

import pytest

from aislerec.operators import display, recommend, users

STORE = "user_id bigint, recommendations array<struct<item_id_numeric:bigint, name:string>>"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stored_lists_are_served_with_a_status(spark):
    store = spark.createDataFrame([(7, [(3, "Tea"), (0, None)]), (9, [])], STORE)
    asked = spark.createDataFrame([(x,) for x in (" 7 ", "7", "8", "9", "", "seven", "7.0", None, "7")], "request string")
    found = {r.request: (r.status, r.user_id, r.recommendations) for r in recommend.serve_recommendations(asked, store).collect()}
    assert found == {" 7 ": ("ok", 7, [(3, "Tea"), (0, None)]), "7": ("ok", 7, [(3, "Tea"), (0, None)]),
                     "8": ("ok", 8, []), "9": ("ok", 9, []), "": ("missing", None, None), None: ("missing", None, None),
                     "seven": ("invalid", None, None), "7.0": ("invalid", None, None)}


def test_login_finds_the_smallest_id_of_a_name(spark):
    accounts = spark.createDataFrame([(12, "ann"), (4, "ann"), (5, "Bob"), (6, None)], "user_id bigint, username string")
    asked = spark.createDataFrame([("ann",), ("bob",), ("Bob",), ("ann",), (None,)], "username string")
    assert rows(users.resolve_users(asked, accounts)) == sorted(
        [("ann", "4", True), ("bob", None, False), ("Bob", "5", True), (None, None, False)], key=repr)


def test_cards_have_defaults(spark):
    store = spark.createDataFrame([(7, [(0, "Tea"), (None, "")]), (9, []), (10, None)], STORE)
    assert rows(display.recommendation_cards(store)) == [
        (7, 0, "rec-0", "0", "Tea", "N/A"), (7, 1, "rec-1", "N/A", "Unnamed Product", "N/A")]


def test_images_pair_by_position(spark):
    paired = spark.createDataFrame(
        [(1, [(2.5, "Tea"), (None, "Rice"), (1.0, "Salt")], ["tea.png", ""]), (2, [(1.0, "Oil")], None), (3, [], ["spare.png"])],
        "user_id bigint, details array<struct<price:double, name:string>>, image_urls array<string>")
    blank = display.PLACEHOLDER_IMAGE
    assert rows(display.zip_recommendation_arrays(paired)) == [
        (1, 0, 2.5, "Tea", "tea.png"), (1, 1, None, "Rice", blank), (1, 2, 1.0, "Salt", blank), (2, 0, 1.0, "Oil", blank)]


def test_pairs_are_scored_by_their_inner_product(spark):
    factors = lambda found: spark.createDataFrame(found, "id int, features array<float>")
    pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (1, 12), (1, 10)], "user_id bigint, item_id_numeric bigint")
    scored = recommend.score_pairs(pairs, factors([(1, [1.0, 2.0])]), factors([(10, [3.0, 0.5]), (11, [-1.0, 0.0])]))
    assert sorted((r.user_id, r.item_id_numeric, r.prediction) for r in scored.collect()) == [
        (1, 10, pytest.approx(4.0)), (1, 10, pytest.approx(4.0)), (1, 11, pytest.approx(-1.0))]
