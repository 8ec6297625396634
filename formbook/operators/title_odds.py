"""Estimate division title odds by Monte Carlo simulation of a season's remaining games.

All trials for a division run in one task, so only the games are shuffled. A division that is too large for
one task is split into buckets of teams (``heat``), whose best results are merged per trial. A team with
too many games for one task has them split into shards (``part``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, monotonically_increasing_id

from formbook import settings
from formbook.operators.keys import lookup_join
from formbook.operators.picks import projected_wins
from formbook.operators.sides import build_team_log
from formbook.operators.teams import get_consistent_teams
from formbook.workspace import ScratchTable, materialize

# An estimate from this many trials has a standard error of at most 0.0065.
DEFAULT_TRIALS = 6000

_DIVISION_KEYS = ["conference", "division"]
_DRAW_BATCH_SIZE = 2**15
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def simulate_title_odds(
    scored: DataFrame, teams: DataFrame, seed: int, trials: int = DEFAULT_TRIALS
) -> DataFrame:
    """Return the wins, remaining games and expected title share of each team that has a division.

    ``scored`` holds one season's games with ``p_home``. Teams tied on wins share the title. Each outcome
    is derived from a hash of the seed, game and trial, so both teams get the same result without being
    co-located, and task retries are deterministic.
    """
    if trials < 1:
        raise ValueError(f"at least one trial is needed, not {trials}")
    with ScratchTable(
        scored.select(
            "game_id", "home_team", "away_team", "home_score", "away_score", "p_home"
        )
    ) as games:
        standings = materialize(_build_standings(games, teams))
        with ScratchTable(
            _build_simulation_entries(_find_contenders(standings, trials), games, seed)
        ) as entries:
            title_shares = _sum_title_shares(entries, trials)
    return standings.join(title_shares, "entrant", "left").selectExpr(
        "team",
        *_DIVISION_KEYS,
        "wins",
        "remaining",
        f"coalesce(titles, 0) / {trials} as title_chance",
    )


def _build_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Build standings with surrogate keys for team (``entrant``) and division (``race``) to keep trial rows narrow."""
    team_divisions = (
        get_consistent_teams(teams).select("team", *_DIVISION_KEYS).dropna()
    )
    records = projected_wins(games).join(team_divisions, "team")
    leaders = records.groupBy(*_DIVISION_KEYS).agg(
        expr("max(wins) as most_wins"), expr("xxhash64(min(team)) as race")
    )
    return lookup_join(records, leaders, _DIVISION_KEYS, "inner").withColumn(
        "entrant", monotonically_increasing_id()
    )


def _find_contenders(standings: DataFrame, trials: int) -> DataFrame:
    """Return the teams that can still win, each with its bucket (``heat``) and shard count (``parts``).

    A team with multiple shards gets its own bucket. ``divided`` flags divisions that span multiple tasks.
    """
    block_rows = settings.get_block_rows(standings.sparkSession)
    task_rows = settings.get_task_rows(standings.sparkSession)
    contenders = standings.filter("wins + remaining >= most_wins").withColumn(
        "parts", expr(f"greatest(ceil(remaining / {block_rows}), 1)")
    )
    divisions = contenders.groupBy("race").agg(
        expr(
            f"ceil(greatest(count(1) * {trials:d} / {task_rows}, sum(if(parts = 1, remaining, 0)) / {block_rows})) as heats"
        ),
        expr("max(parts) as most_parts"),
    )
    bucket_expr = "if(parts = 1, pmod(xxhash64(team), heats), -1 - entrant) as heat"
    return lookup_join(contenders, divisions, ["race"], "inner").selectExpr(
        "team",
        "entrant",
        "race",
        "wins",
        "parts",
        bucket_expr,
        "heats > 1 or most_parts > 1 as divided",
    )


def _build_simulation_entries(
    contenders: DataFrame, games: DataFrame, seed: int
) -> DataFrame:
    """Build each contender's rows: one for current wins and one per remaining game, with home-win threshold ``bar``."""
    team_log = build_team_log(
        games.filter(
            "(home_score is null or away_score is null) and p_home is not null"
        )
    ).selectExpr(
        "team",
        "side = 'home' as at_home",
        f"xxhash64(xxhash64({seed:d}, game_id)) as game_seed",
        "(p_home - 0.5D) * pow(2, 64) as bar",
    )
    return (
        lookup_join(team_log, contenders.drop("wins"), ["team"], "inner")
        .unionByName(contenders, allowMissingColumns=True)
        .withColumn("part", expr("pmod(coalesce(game_seed, 0), parts)"))
        .drop("team")
    )


def _sum_title_shares(entries: DataFrame, trials: int) -> DataFrame:
    """Sum each team's title shares across all trials."""

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        # The input is small but compute-heavy, so fix the partition count to stop Spark coalescing by size.
        return df.repartition(
            settings.get_shuffle_partitions(df.sparkSession), *keys
        ).groupBy(*keys)

    by_shard = repartition_and_group(
        entries.filter("divided"), "race", "heat", "part"
    ).applyInArrow(
        lambda table: _compute_trial_leaders(trials, table),
        "race long, heat long, trial long, wins long, sharers long",
    )
    by_bucket = by_shard.groupBy("race", "heat", "trial").agg(
        expr("sum(wins) as wins"), expr("max(sharers) as sharers")
    )
    with ScratchTable(by_bucket) as bucket_leaders:
        tie_counts = bucket_leaders.groupBy("race", "trial", "wins").agg(
            expr("sum(sharers) as sharers")
        )
        division_leaders = tie_counts.groupBy("race", "trial").agg(
            expr("max(wins) as wins"), expr("max_by(sharers, wins) as sharers")
        )
        winning_buckets = lookup_join(
            bucket_leaders.drop("sharers"),
            division_leaders,
            ["race", "trial", "wins"],
            "inner",
        )
        single_team_shares = winning_buckets.filter("heat < 0").selectExpr(
            "-1 - heat as entrant", "sharers", "1L as times"
        )
        bucketed_shares = (
            repartition_and_group(entries.filter("heat >= 0"), "race", "heat")
            .cogroup(
                repartition_and_group(
                    winning_buckets.filter("heat >= 0"), "race", "heat"
                )
            )
            .applyInArrow(
                lambda left, right: _count_title_shares(trials, left, right),
                "entrant long, sharers long, times long",
            )
        )
        # Sum as decimals so the result does not depend on aggregation order.
        share_sum = expr(
            "double(sum(int(times) * cast(1 / sharers as decimal(18, 17)))) as titles"
        )
        return materialize(
            bucketed_shares.unionByName(single_team_shares)
            .groupBy("entrant")
            .agg(share_sum)
        )


def _compute_trial_leaders(trials: int, entries: pa.Table) -> pa.Table:
    """For one shard of a bucket, return each trial's highest win total and the number of teams tied on it."""
    _, final_wins = _simulate_final_wins(entries, trials)
    max_wins = final_wins.max(axis=0)
    keys = {
        name: np.full(trials, entries[name][0].as_py()) for name in ("race", "heat")
    }
    return pa.table(
        {
            **keys,
            "trial": np.arange(trials),
            "wins": max_wins,
            "sharers": (final_wins == max_wins).sum(axis=0),
        }
    )


def _count_title_shares(
    trials: int, entries: pa.Table, winning_trials: pa.Table
) -> pa.Table:
    """Count the titles (``times``) of each team in a bucket, grouped by the number of tied winners (``sharers``).

    If the division spans multiple tasks, ``winning_trials`` holds the trials in which this bucket has a winner.
    """
    team_ids, final_wins = _simulate_final_wins(entries, trials)
    is_leader = final_wins == final_wins.max(axis=0)
    if entries["divided"][0].as_py():
        is_leader, num_tied = (
            is_leader[:, winning_trials["trial"].to_numpy()],
            winning_trials["sharers"].to_numpy(),
        )
    else:
        num_tied = is_leader.sum(axis=0)
    tie_sizes, size_idx_by_trial = np.unique(num_tied, return_inverse=True)
    counts = np.array(
        [
            np.bincount(size_idx_by_trial[mask], minlength=len(tie_sizes))
            for mask in is_leader
        ]
    )
    team_idx, size_idx = counts.nonzero()
    return pa.table(
        {
            "entrant": team_ids[team_idx],
            "sharers": tie_sizes[size_idx],
            "times": counts[team_idx, size_idx],
        }
    )


def _simulate_final_wins(
    entries: pa.Table, trials: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the team IDs and a matrix of simulated win totals with shape (teams, trials)."""
    team_ids, team_indices = np.unique(
        entries["entrant"].to_numpy(), return_inverse=True
    )
    is_game = entries["bar"].is_valid().to_numpy()
    final_wins = np.zeros((len(team_ids), trials), np.int64)
    final_wins[team_indices[~is_game]] = entries["wins"].drop_null().to_numpy()[:, None]

    seeds, thresholds, at_home = (
        entries[name].drop_null().to_numpy()[:, None]
        for name in ("game_seed", "bar", "at_home")
    )
    team_indices = team_indices[is_game]
    premixed = _premix_trial_numbers(trials)
    batch_size = max(_DRAW_BATCH_SIZE // trials, 1)
    for start in range(0, len(team_indices), batch_size):
        batch = slice(start, start + batch_size)
        outcomes = (
            _generate_draws(seeds[batch], premixed) < thresholds[batch]
        ) == at_home[batch]
        for team_idx, wins in zip(team_indices[batch], outcomes, strict=True):
            final_wins[team_idx] += wins
    return team_ids, final_wins


def _premix_trial_numbers(trials: int) -> np.ndarray:
    """Precompute the seed-independent part of the hash for trial numbers 1 through ``trials``."""
    return _rotate_left(np.arange(1, trials + 1, dtype=np.uint64) * _XXH64_PRIMES[0])


def _generate_draws(seeds: np.ndarray, premixed: np.ndarray) -> np.ndarray:
    """Compute signed XXH64 hashes from the output of ``_premix_trial_numbers`` for a column vector of seeds."""
    draws = _rotate_left(seeds.view(np.uint64) + (_XXH64_PRIMES[4] + 4)) ^ premixed
    draws *= _XXH64_PRIMES[1]
    draws += _XXH64_PRIMES[2]
    for shift, prime in ((33, _XXH64_PRIMES[1]), (29, _XXH64_PRIMES[2])):
        draws ^= draws >> shift
        draws *= prime
    draws ^= draws >> 32
    return draws.view(np.int64)


def _rotate_left(values: np.ndarray) -> np.ndarray:
    return values << 23 | values >> 41
