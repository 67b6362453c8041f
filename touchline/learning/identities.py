"""Entity resolution for club names across the feed and the fixture register.

Names are linked by three kinds of evidence:

- `spelling`: they match after normalising case, accents, punctuation, spacing and stopwords like `FC`.
- `typo`: within a league season, a rare name is one edit from a frequent name that it never played.
- `schedule`: a register-only name and a feed name repeatedly appear in fixtures with the same
  date, home/away side and opponent.
"""

import unicodedata

from pyspark.sql import DataFrame

from touchline.functions.columns import literal, aliased_columns
from touchline.functions.keys import surrogate_key
from touchline.models.register import trimmed_fixtures
from touchline.operators.components import connected_components
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import (
    null_safe_join,
    join_role_playing_dimension,
    union_by_name,
)
from touchline.operators.sides import unpivot_mirrored
from touchline.operators.similarity import find_pairs_within_one_edit
from touchline.schemas import MATCH_KEY_COLUMNS, SLICE_COLUMNS
from touchline.scratch import ScratchSpace, materialize

# Generic "football club" abbreviations, ignored when comparing names.
CLUB_STOPWORDS = ("fc", "afc", "cf")

# Clubs in a league play about equally often, so a name this many times rarer than a similar one is a typo.
TYPO_FREQUENCY_RATIO = 3
# Minimum number of matching fixtures required to link two dissimilar names.
MIN_SHARED_FIXTURES = 3

_LATIN_LETTERS = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in _LATIN_LETTERS
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def normalise_name(name: str) -> str:
    """Return SQL that normalises a name for matching, falling back to the original if the result is empty."""
    accented, unaccented = (
        literal("".join(letters)) for letters in (_BASE_LETTERS, _BASE_LETTERS.values())
    )
    cleaned = rf"""regexp_replace(translate(lower({name}), {accented}, {unaccented}), r"[\p{{M}}.']", '')"""
    tokens = rf"split(trim(regexp_replace({cleaned}, r'[^\p{{L}}\p{{N}}]+', ' ')), ' ')"
    filtered_tokens = f"filter({tokens}, word -> word NOT IN ({', '.join(map(literal, CLUB_STOPWORDS))}))"
    return f"coalesce(nullif(array_join({filtered_tokens}, ' '), ''), {name})"


def resolve_clubs(staged_df: DataFrame, fixtures_df: DataFrame) -> DataFrame:
    """Return one row per team name in either source, with its resolved club and the `evidence` for the link.

    A club's canonical name is its most frequent feed spelling, so `club_key` is that team's `team_key`.
    """
    matches_df = union_by_name(
        staged_df.selectExpr(*SLICE_COLUMNS, *MATCH_KEY_COLUMNS, "true AS in_feed"),
        trimmed_fixtures(fixtures_df).selectExpr(
            *SLICE_COLUMNS, *MATCH_KEY_COLUMNS, "false AS in_feed"
        ),
    )
    mentions_df = unpivot_mirrored(
        matches_df,
        shared=(*SLICE_COLUMNS, "match_date", "in_feed"),
        mirrored={
            "team_name": ("home_team", "away_team"),
            "opponent_name": ("away_team", "home_team"),
            "is_home": ("true", "false"),
        },
    ).filter("team_name IS NOT NULL")

    with ScratchSpace(staged_df.sparkSession, "identities") as scratch:
        mentions_df = scratch.keep(mentions_df)
        count_aggs = aliased_columns(
            feed_matches="count_if(in_feed)", register_matches="count_if(NOT in_feed)"
        )
        name_counts_df = mentions_df.groupBy("team_name").agg(*count_aggs)
        names_df = materialize(
            name_counts_df.select(
                "*", *aliased_columns(folded=normalise_name("team_name"))
            )
        )
        roles = {"team_name": "name", "opponent_name": "opponent"}
        normalised_df = scratch.keep(
            join_role_playing_dimension(
                mentions_df, names_df, "team_name", "folded", roles
            ).drop(*roles)
        )
        links_df = materialize(
            union_by_name(
                _find_typo_links(normalised_df),
                _find_schedule_links(normalised_df, names_df),
            )
        )
        components_df = connected_components(links_df, "name", "other").toDF(
            "folded", "component"
        )

    members_df = names_df.join(components_df, "folded", "left").select(
        "*", *aliased_columns(club="coalesce(component, folded)")
    )
    canonical_df = deduplicate_by_precedence(
        members_df, ["club"], ["feed_matches", "register_matches", "team_name"]
    )
    canonical_df = canonical_df.select(
        "club", *aliased_columns(club_name="team_name", club_folded="folded")
    )
    evidence_df = links_df.groupBy(*aliased_columns(folded="name")).agg(
        *aliased_columns(link="max(evidence)")
    )
    evidence_expr = """CASE WHEN team_name = club_name THEN 'own_name'
                       WHEN folded = club_folded THEN 'spelling' ELSE coalesce(link, 'chain') END"""
    return null_safe_join(
        null_safe_join(members_df, canonical_df, ["club"]), evidence_df, ["folded"]
    ).select(
        *aliased_columns(team_key=surrogate_key("team_name")),
        "team_name",
        *aliased_columns(club_key=surrogate_key("club_name")),
        "club_name",
        *aliased_columns(evidence=evidence_expr),
        "feed_matches",
        "register_matches",
    )


def _find_typo_links(mentions_df: DataFrame) -> DataFrame:
    """Return (name, other) edges from each likely typo to its most frequent candidate correction."""
    counts_df = (
        mentions_df.filter("name != ''")
        .groupBy(*SLICE_COLUMNS, "name")
        .agg(*aliased_columns(uses="count(*)"))
    )
    pairs_df = find_pairs_within_one_edit(
        counts_df, SLICE_COLUMNS, member="name", text="name"
    )
    directed_pairs_df = unpivot_mirrored(
        pairs_df, shared=(), mirrored={"own": ("a", "b"), "twin": ("b", "a")}
    )
    candidates_df = (
        directed_pairs_df.groupBy(
            *aliased_columns(name="own.name", opponent="twin.name")
        )
        .agg(*aliased_columns(uses="sum(own.uses)", twin_uses="sum(twin.uses)"))
        .filter(f"uses * {TYPO_FREQUENCY_RATIO} <= twin_uses")
    )
    join_keys = ["name", "opponent"]
    non_opponents_df = candidates_df.join(
        mentions_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    # Keep one link per typo, so that a typo similar to two clubs cannot merge them.
    best_links_df = deduplicate_by_precedence(
        non_opponents_df, ["name"], ["twin_uses", "opponent"]
    )
    return best_links_df.selectExpr("name", "opponent AS other", "'typo' AS evidence")


def _find_schedule_links(mentions_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return (name, other) edges from register-only names to feed names by majority vote over shared fixtures."""
    fixture_keys = [*SLICE_COLUMNS, "match_date", "is_home", "opponent"]
    feed_names_df = names_df.filter("feed_matches > 0").selectExpr("folded AS name")
    register_only_df = null_safe_join(
        mentions_df.filter("NOT in_feed"), feed_names_df, ["name"], "left_anti"
    )
    feed_df = mentions_df.filter("in_feed AND name != ''").join(
        register_only_df, fixture_keys, "left_semi"
    )

    def get_unambiguous_names(df: DataFrame, alias: str) -> DataFrame:
        # Drop fixture keys with several names: an opponent playing several teams in one day is ambiguous.
        grouped_df = df.groupBy(*fixture_keys).agg(
            *aliased_columns(**{alias: "min(name)"}, last_name="max(name)")
        )
        return grouped_df.filter(f"{alias} = last_name").drop("last_name")

    matched_df = get_unambiguous_names(register_only_df, "name").join(
        get_unambiguous_names(feed_df, "other"), fixture_keys
    )
    votes_df = matched_df.groupBy("name", "other").count()
    return (
        votes_df.groupBy("name")
        .agg(*aliased_columns(best="max(struct(count, other))", total="sum(count)"))
        .filter(f"best.count >= {MIN_SHARED_FIXTURES} AND 2 * best.count > total")
        .selectExpr("name", "best.other", "'schedule' AS evidence")
    )
