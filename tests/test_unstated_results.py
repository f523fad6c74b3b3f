"""Jobs whose exact output has no reference SQL, checked against brute-force values or invariants."""

import json

import pytest

from oracle import assert_same_rows, duck, duck_rows
from patternworks.operators import graph
from patternworks.plans import games, matches, web_reports

SCALES = ["sf0.001", "odd"]


def _num(v):
    return None if v is None else round(float(v), 4)


@pytest.mark.parametrize("scale", SCALES)
def test_player_vertices_decode_to_brute_force_values(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = []
    for r in games.player_vertices(spark, data_dir).collect():
        p = json.loads(r.properties)
        assert list(p) == ["player_name", "number_of_games", "total_points"]
        got.append((r.identifier, r.type, p["player_name"], p["number_of_games"], _num(p["total_points"])))
    expected = duck_rows(duck(data_dir), """
        WITH g AS (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details
                   WHERE player_id IS NOT NULL GROUP BY 1, 2, 3)
        SELECT g.player_id, 'player', (SELECT min(player_name) FROM game_details d WHERE d.player_id = g.player_id),
               count(DISTINCT game_id), coalesce(sum(pts), 0) FROM g GROUP BY g.player_id""")
    assert_same_rows(got, [(a, b, c, d, _num(e)) for a, b, c, d, e in expected], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_player_game_edges_decode_to_brute_force_values(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = []
    for r in games.player_game_edges(spark, data_dir).collect():
        p = json.loads(r.properties)
        assert list(p) == ["start_position", "pts", "team_id", "team_abbreviation"]
        got.append((r.subject_identifier, r.subject_type, r.object_identifier, r.object_type, r.edge_type,
                    p["start_position"], _num(p["pts"]), p["team_id"], p["team_abbreviation"]))
    kept = games._dedup_sql(
        ["player_id", "game_id"], "(SELECT * FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL)"
    )
    expected = duck_rows(duck(data_dir), f"""
        SELECT player_id, 'player', game_id, 'game', 'plays_in', start_position, pts, team_id, team_abbreviation
        FROM ({kept})""")
    assert_same_rows(got, [r[:6] + (_num(r[6]),) + r[7:] for r in expected], scale)


def test_layout_comparisons_report_every_row(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    con = duck(data_dir)
    matched = duck_rows(con, "SELECT count(*) FROM matches WHERE match_id IN (SELECT match_id FROM match_details)")[0][0]
    layouts = {r.layout: r for r in matches.match_sort_layout_comparison(spark, data_dir).collect()}
    assert set(layouts) == set(matches.SORT_CANDIDATES)
    assert all(r.rows == matched and r.files >= 1 and r.bytes > 0 for r in layouts.values())
    events = duck_rows(con, "SELECT count(*) FROM web_events")[0][0]
    sizes = {r.layout: r for r in web_reports.events_sort_layout_sizes(spark, data_dir).collect()}
    assert set(sizes) == {"unsorted", "local_sort", "global_sort"}
    assert all(r.rows == events and r.bytes > 0 for r in sizes.values())


def _separations(links, start):
    """Fewest links from the start to each node, by a queue."""
    found, queue = {start: 0}, [start]
    for node in queue:
        for other in links.get(node, ()):
            if other not in found:
                found[other] = found[node] + 1
                queue.append(other)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_teammate_separation_equals_a_queue_based_search(spark, data_root, scale):
    con = duck(f"{data_root}/{scale}")
    start = con.sql("SELECT player_id FROM game_details WHERE player_id IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT game_id) DESC, 1 LIMIT 1").fetchall()[0][0]
    links = {}
    for a, b in con.sql("SELECT DISTINCT a.player_id, b.player_id FROM game_details a JOIN game_details b USING (game_id, team_id) WHERE a.player_id <> b.player_id").fetchall():
        links.setdefault(a, set()).add(b)
    found = _separations(links, start)
    players = [p for (p,) in con.sql("SELECT DISTINCT player_id FROM game_details WHERE player_id IS NOT NULL").fetchall()]
    wanted = [(p, start, len(links.get(p, ())), found.get(p)) for p in players]
    assert_same_rows(list(map(tuple, games.teammate_separation(spark, f"{data_root}/{scale}").collect())), wanted, scale)


def test_separations_follow_long_chains_and_leave_other_islands_out(spark, tmp_path):
    pairs = [(i, i + 1) for i in range(12)] + [(12, 0), (3, 20), (50, 51)]
    links = spark.createDataFrame([*pairs, *((b, a) for a, b in pairs)], "a long, b long")
    neighbours = {}
    for a, b in links.collect():
        neighbours.setdefault(a, set()).add(b)
    found = graph.separations(links, 0, f"{tmp_path}/steps").collect()
    assert sorted(map(tuple, found)) == sorted(_separations(neighbours, 0).items())
