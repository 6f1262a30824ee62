"""Tests comparing fuzzy name matching with a brute-force pairwise search."""

import random
from string import ascii_uppercase

import pytest

from epimart.operators.near_match import generate_candidate_pairs, find_nearest_names
from epimart.queries.quality import near_match_names
from epimart.queries.statements import load_sql
from epimart.runtime import create_small_df
from tests.comparison import assert_same_rows, connect

ALPHABET = "ABÉ𝔘 "


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_nearest_match(name, choices):
    distances = [
        (edit_distance(name, c), c) for c in choices if abs(len(c) - len(name)) <= 2
    ]
    distance, choice = min(distances, default=(3, None))
    return (name, choice, distance) if distance <= 2 else (name, None, None)


def apply_random_edits(name, rng):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *ALPHABET]) + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize("lengths", [(1, 7), (60, 70), (150, 152)])
def test_matches_every_name_within_max_edit_distance(spark, lengths):
    rng = random.Random(lengths[0])
    choices = sorted(
        {"".join(rng.choices(ALPHABET, k=rng.randint(*lengths))) for _ in range(14)}
    )
    names = {apply_random_edits(choice, rng) for choice in choices for _ in range(10)}
    for choice in choices:
        names |= {
            choice[2:],
            choice[:-2],
            f"ZZ{choice}",
            f"Z{choice}Z",
            choice[1:] + "Z",
        }
    dfs = (
        create_small_df(spark, zip(group), "name string") for group in (names, choices)
    )
    expected = [
        match
        for name in names
        if (match := brute_force_nearest_match(name, choices))[1] is not None
    ]
    assert_same_rows(find_nearest_names(*dfs).collect(), expected)


def test_prunes_candidate_pairs_for_many_similar_names(spark):
    similar_names = [f"D {number:03}" for number in range(1000)]
    names = similar_names[::9]
    choices = sorted(set(similar_names) - set(similar_names[::9]))
    dfs = [
        create_small_df(spark, zip(group), "name string") for group in (names, choices)
    ]
    expected = [brute_force_nearest_match(name, choices) for name in names]
    assert_same_rows(find_nearest_names(*dfs).collect(), expected)
    # Each name has about 240 choices within two edits.
    assert generate_candidate_pairs(*dfs).count() < 50 * len(names)


def test_prunes_candidate_pairs_for_long_names_with_common_prefix(spark):
    rng = random.Random(0)
    prefix = "".join(rng.choices(ascii_uppercase, k=62))
    suffixes = sorted({"".join(rng.choices(ascii_uppercase, k=6)) for _ in range(150)})
    typos = sorted({apply_random_edits(suffix, rng) for suffix in suffixes[:30]})
    dfs = [
        create_small_df(spark, [(prefix + suffix,) for suffix in group], "name string")
        for group in (typos, suffixes)
    ]
    matches = (brute_force_nearest_match(typo, suffixes) for typo in typos)
    expected = [
        (prefix + typo, prefix + suffix, dist)
        for typo, suffix, dist in matches
        if suffix
    ]
    assert_same_rows(find_nearest_names(*dfs).collect(), expected)
    assert generate_candidate_pairs(*dfs).distinct().count() < 3 * len(typos)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_unmatched_country_suggestions_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as connection:
        spellings = set(connection.sql(load_sql("report_names")).fetchall())
    known_names = {
        name.upper()
        for dataset, name, _ in spellings
        if name and dataset == "indicators"
    }
    unmatched_names = {name.upper() for _, name, _ in spellings if name} - known_names
    expected = [
        brute_force_nearest_match(name, known_names) for name in unmatched_names
    ]
    assert expected
    assert_same_rows(near_match_names(spark, data_dir).collect(), expected)
