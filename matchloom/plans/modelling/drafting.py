"""Draft assistance: last-pick recommendations and similarity search over historical drafts."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, first, sort_array

from matchloom.functions.rates import PRIOR_WINS, record
from matchloom.game import ROLES, SLOTS
from matchloom.operators.keys import union_all
from matchloom.operators.skew import broadcast_if_small, bloom_prefilter
from matchloom.plans import views
from matchloom.plans.modelling.datasets import (
    HOLDOUT_FROM,
    drafts_with_patch,
    split_by_patch,
)
from matchloom.schema import TEAM_STATS
from matchloom.sources.store import Store
from matchloom.workspace import Scratch, materialize

# There are five rows per champion, each holding roster-length arrays: about 16 MB at this limit.
_MAX_BROADCAST_RECORDS = 2_000

# Slot set sizes tried in each pass of the similarity search. Very large and very small sets are rare, so they
# are grouped into one pass each.
_OVERLAP_PASSES = (range(7, 11), range(6, 7), range(5, 6), range(4, 5), range(4))


def _related_slots(slot: int) -> list[int]:
    """Return a slot's four allies in role order, followed by its lane opponent."""
    allies = [
        other
        for other, (team, _) in enumerate(SLOTS)
        if team == SLOTS[slot][0] and other != slot
    ]
    return [*allies, views.enemy_slot(slot)]


def _candidate_stats(train_df: DataFrame, role: str) -> DataFrame:
    """Count games and wins for every champion in ``role``, per ``other`` champion and its ``relation``.

    Every row has the same ``candidates`` array, with ``games`` and ``wins`` aligned to it, so that a draft's five
    rows can be summed element-wise. The table size depends only on the roster.
    """
    pairs_sql = ", ".join(
        f"struct({relation}, champions[{other}], champions[{slot}], {'label' if team == 100 else '1 - label'} AS win)"
        for slot, (team, slot_role) in enumerate(SLOTS)
        if slot_role == role
        for relation, other in enumerate(_related_slots(slot))
    )
    counts_df = (
        train_df.selectExpr(
            f"inline(array({pairs_sql})) AS (relation, other, candidate, win)"
        )
        .groupBy("relation", "other", "candidate")
        .agg(*record())
    )
    return (
        counts_df.groupBy("relation", "other")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(candidate, struct(games, wins)))) AS seen"
            )
        )
        .withColumn(
            "candidates", counts_df.agg(sort_array(collect_set("candidate"))).scalar()
        )
        .selectExpr(
            "relation",
            "other",
            "candidates",
            *(
                f"transform(candidates, id -> coalesce(seen[id].{name}, 0)) AS {name}"
                for name in ("games", "wins")
            ),
        )
    )


def suggest_last_pick(
    spark: SparkSession,
    data_dir: str,
    team: int = 200,
    role: str = "support",
    places: int = 3,
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Recommend the top champions for one slot of each holdout game, given the other nine picks and the bans.

    Candidates are the unpicked, unbanned champions that played the role in earlier patches. Each is scored by its
    smoothed win rate, pooled over its games with each of the four allies and against the lane opponent.
    """
    store = Store(spark, data_dir)
    train_df, games_df = split_by_patch(drafts_with_patch(store), holdout_from)
    stats_df = materialize(_candidate_stats(train_df, role))
    games_df = games_df.join(
        views.banned_champions(store.read_or_empty(TEAM_STATS)), "match_id", "left"
    )
    open_slot = SLOTS.index((team, role))
    lookup_df = broadcast_if_small(stats_df, _MAX_BROADCAST_RECORDS)
    for relation, slot in enumerate(_related_slots(open_slot)):
        relation_stats_df = lookup_df.filter(col("relation") == relation).selectExpr(
            *(f"{name} AS {name}_{relation}" for name in ("other", "games", "wins"))
        )
        games_df = games_df.join(
            relation_stats_df, expr(f"champions[{slot}] = other_{relation}"), "left"
        )

    def build_sum_sql(name: str) -> str:
        return " + ".join(
            f"coalesce({name}_{relation}[i], 0)" for relation in range(len(ROLES))
        )

    score_sql = f"({build_sum_sql('wins')} + {PRIOR_WINS}) / ({build_sum_sql('games')} + {2 * PRIOR_WINS})"
    picked_sql = ", ".join(
        f"champions[{slot}]" for slot in range(len(SLOTS)) if slot != open_slot
    )
    ranking_sql = f"""sort_array(filter(
        transform(candidates, (id, i) -> struct(-{score_sql} AS shortfall, id)),
        option -> option.id NOT IN ({picked_sql}) AND array_contains(banned, option.id) IS NOT TRUE
    ))"""
    return (
        games_df.withColumn("candidates", stats_df.agg(first("candidates")).scalar())
        .selectExpr(
            "match_id",
            f"posexplode(slice({ranking_sql}, 1, {places:d})) AS (index, option)",
        )
        .selectExpr(
            "match_id",
            "index + 1 AS place",
            "option.id AS champion_id",
            "-option.shortfall AS score",
        )
    )


@cache
def covering_slot_sets() -> tuple[int, ...]:
    """Return slot sets, as bitmasks, such that every slot set equals one of them or one of them plus a single slot.

    The full set is always included. Greedy set cover selects about a fifth of all possible sets.
    """
    full_mask = 2 ** len(SLOTS) - 1
    coverage = {
        mask: sum(
            1 << superset
            for superset in {mask, *(mask | 1 << slot for slot in range(len(SLOTS)))}
        )
        for mask in range(full_mask + 1)
    }
    selected, uncovered = [full_mask], (1 << full_mask) - 1
    while uncovered:
        selected.append(
            max(coverage, key=lambda mask: (coverage[mask] & uncovered).bit_count())
        )
        uncovered &= ~coverage[selected[-1]]
    return tuple(selected)


def _draft_signatures(drafts_df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Compute a hash ``signature`` of the champions in the masked slots, for each draft and mask."""
    slots = range(len(SLOTS))
    signature_sql = " ^ ".join(
        f"IF(mask & {1 << slot} = 0, 0, hash_{slot})" for slot in slots
    )
    return (
        drafts_df.selectExpr(
            "game",
            *(f"xxhash64({slot}, champions[{slot}]) AS hash_{slot}" for slot in slots),
        )
        .withColumn("mask", explode(expr(f"array({', '.join(map(str, masks))})")))
        .selectExpr("game", "mask", f"{signature_sql} AS signature")
    )


def _distinct_drafts(games_df: DataFrame) -> DataFrame:
    return games_df.groupBy("champions").agg(F.min("first_row").alias("game"))


def _find_similar_drafts(
    query_df: DataFrame, query_count: int, past_df: DataFrame, masks: Sequence[int]
) -> DataFrame:
    """Add a ``precedent`` to each query draft: the past draft that matches on the largest of ``masks``, if any.

    ``query_count`` is the row count of ``query_df``. The optimizer estimates both join sides from their drafts
    rather than their exploded signatures, so the merge hint stops it from broadcasting either.
    """
    query_signatures_df = _draft_signatures(query_df, masks)
    candidates_df = bloom_prefilter(
        _draft_signatures(past_df, masks),
        query_signatures_df,
        "signature",
        query_count * len(masks),
    )
    nearest_df = (
        query_signatures_df.join(
            candidates_df.groupBy("signature")
            .agg(F.min("game").alias("precedent"))
            .hint("merge"),
            "signature",
        )
        .groupBy("game")
        .agg(
            expr(
                f"max_by(precedent, shiftleft(bit_count(mask), {len(SLOTS)}) + mask) AS precedent"
            )
        )
    )
    return query_df.join(nearest_df, "game", "left")


def approx_similar_drafts(
    spark: SparkSession, data_dir: str, recent_from: int = HOLDOUT_FROM
) -> DataFrame:
    """For each recent clean game, find a past game whose slot overlap is within one slot of the best possible.

    To avoid pairwise comparison, each distinct draft is indexed by its signatures over ``covering_slot_sets``, with
    one representative past game per signature. The slots a game shares with its true nearest neighbour always
    contain a covering set at most one slot smaller, so taking the largest matching set guarantees the bound. Larger
    sets are tried first and only unmatched drafts continue to the next pass, so the search ends sooner with more
    history.
    """
    past_df, recent_df = split_by_patch(
        drafts_with_patch(Store(spark, data_dir)), recent_from
    )
    with Scratch(spark) as scratch:
        past_drafts_df, unmatched_df = (
            scratch.table(_distinct_drafts(df)) for df in (past_df, recent_df)
        )
        matched_dfs = [unmatched_df.limit(0).withColumn("precedent", col("game"))]
        for sizes in _OVERLAP_PASSES:
            if not (unmatched_count := unmatched_df.count()):
                break
            masks = [mask for mask in covering_slot_sets() if mask.bit_count() in sizes]
            result_df = scratch.table(
                _find_similar_drafts(
                    unmatched_df, unmatched_count, past_drafts_df, masks
                )
            )
            matched_dfs.append(result_df.filter("precedent IS NOT NULL"))
            unmatched_df = result_df.filter("precedent IS NULL").drop("precedent")
        nearest_df = materialize(union_all(matched_dfs))
    lookup_df = past_df.selectExpr(
        "first_row AS precedent", "match_id AS similar_match_id", "champions AS theirs"
    )
    overlap_sql = " + ".join(
        f"int(champions[{slot}] = theirs[{slot}])" for slot in range(len(SLOTS))
    )
    return recent_df.join(
        nearest_df.join(lookup_df, "precedent"), "champions", "left"
    ).selectExpr("match_id", "similar_match_id", f"{overlap_sql} AS shared_slots")
