"""Simulated seasons with the stand-in scorer, replayed game by game in plain Python."""

import hashlib
from collections import Counter

from diamondcast import jobs
from diamondcast.sources import circuits as CI
from diamondcast.sources import logs as L


def draw(*parts):
    return int(hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()[:8], 16) / 2**32


def play(slots, seeds, leagues, chance, scenario):
    """Bracket rows of one circuit: {(league, slot): (team_a, team_b, winner, winner_wins, loser_wins)}."""
    played = {}
    for s in sorted(slots, key=lambda s: s["round"]):
        for league in leagues if s["scope"] == "league" else [None]:
            sides = []
            for side, of in (("a", 0), ("b", 1)):
                source = (league or leagues[of], s[f"{side}_from"])
                sides.append(seeds.get((league, s[f"{side}_seed"])) or played.get(source, (None,) * 3)[2])
            if None in sides:
                continue
            wins, game = Counter(), 0
            while max(wins.values(), default=0) < s["wins_needed"]:
                game += 1
                a_wins = draw(42, scenario, s["slot"], *sides, game) < chance[tuple(sides)]
                wins[sides[0 if a_wins else 1]] += 1
            winner = max(sides, key=wins.get) if len(wins) == 2 else next(iter(wins))
            played[league, s["slot"]] = (*sides, winner, s["wins_needed"], min(wins[t] for t in sides))
    return played


def seeds_of(teams, wins):
    """{(league, seed): team}, division winners first, then the three best others."""
    def best(rows):
        return sorted(rows, key=lambda t: (-wins[t["team"]], t["team_ord"]))

    seeds = {}
    for league in {t["league"] for t in teams}:
        rows = [t for t in teams if t["league"] == league]
        first = best([best([t for t in rows if t["division"] == d])[0] for d in {t["division"] for t in rows}])
        others = [t for t in best(rows) if t not in first]
        if len(others) >= 3:
            seeds |= {(league, i): t["team"] for i, t in enumerate(first + others[:3], 1)}
    return seeds


def world(spark, data_dir):
    teams = CI.circuit_teams(L.load_table(spark, data_dir, "circuits")).collect()
    assert len({t["circuit_id"] for t in teams}) == 1
    leagues = list(dict.fromkeys(t["league"] for t in sorted(teams, key=lambda t: t["team_ord"])))
    slots = L.load_table(spark, data_dir, "bracket_slots").collect()
    chance = {(r["home_team"], r["vis_team"]): r["p_home"] for r in jobs._stand_in_chances(spark, data_dir).collect()}
    return teams, leagues, slots, chance


def test_outlook_summary_equals_a_replay(spark, small_dir):
    teams, leagues, slots, chance = world(spark, small_dir)
    schedule = jobs.season_schedule(spark, small_dir).collect()
    got = {r["scenario"]: r for r in jobs.season_outlook_summary(spark, small_dir, scenarios=4).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    for scenario, row in got.items():
        wins = Counter({t["team"]: 0 for t in teams})
        for g in schedule:
            pair = g["home_team"], g["vis_team"]
            for n in range(1, g["games"] + 1):
                wins[pair[0 if draw(42, scenario, "season", *pair, n) < chance[pair] else 1]] += 1
        seeds = seeds_of(teams, wins)
        played = play(slots, seeds, leagues, chance, scenario)
        assert row["top_five"] == sorted(wins, key=lambda t: (-wins[t], t))[:5]
        assert row["seeds"] == [seeds[k] for k in sorted(seeds, key=lambda k: (leagues.index(k[0]), k[1]))]
        assert row["champion"] == next(p[2] for (league, _), p in played.items() if league is None)


def test_bracket_equals_a_replay(spark, small_dir):
    teams, leagues, slots, chance = world(spark, small_dir)
    seeds = {(r["league"], r["seed"]): r["team"] for r in jobs.playoff_seeds(spark, small_dir).where(
        f"season = {jobs.SEASON}").collect()}
    got = jobs.playoff_bracket_fixed_scorer(spark, small_dir).collect()
    assert {(r["league"], r["slot"]): tuple(r)[4:] for r in got} == play(slots, seeds, leagues, chance, 0)
    assert len(got) == 11


def test_title_odds_add_up(spark, small_dir):
    odds = jobs.title_odds_fixed_scorer(spark, small_dir, scenarios=20).collect()
    assert len(odds) == 30
    assert abs(sum(r["playoff_odds"] for r in odds) - 12) < 1e-9
    assert abs(sum(r["title_odds"] for r in odds) - 1) < 1e-9
    assert all(r["title_odds"] <= r["playoff_odds"] for r in odds)
