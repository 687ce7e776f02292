"""Cells of HTML tables, and what box score and schedule pages hold in them.

Pages are read one at a time inside tasks.  Comments and scripts hold no tables; cells,
rows and tables may be left unclosed.
"""

from __future__ import annotations

import re
from datetime import date, datetime
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .selectors import first_inner_html

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)", re.ASCII)


_PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")


def attributes(text: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; the first of equal names counts."""
    found = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def page_tables(html: str, mark: str = ""):
    """(tables, marked): tables as (attributes, rows), rows as (attributes, cells), cells as [attributes, text].

    A cell's attributes are still text.  ``marked`` lists the attributes of all elements of class ``mark``.
    """
    tables, marked, opened, cell, at = [], [], [], None, 0
    for piece in _PIECE.finditer(html):
        if cell is not None:
            cell[1] += html[at:piece.start()]
        at = piece.end()
        _, closes, tag, attrs = piece.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if not closes and mark and mark in attrs and mark in classes(found := attributes(attrs)):
            marked.append(found)
        if tag not in ("table", "tr", "td", "th"):
            continue
        cell = None
        if closes:
            if tag == "table" and opened:
                opened.pop()
        elif tag == "table":
            opened.append((attributes(attrs), []))
            tables.append(opened[-1])
        elif tag == "tr" and opened:
            opened[-1][1].append((attributes(attrs), []))
        elif opened and opened[-1][1]:
            cell = [attrs, ""]
            opened[-1][1][-1][1].append(cell)
    if cell is not None:
        cell[1] += html[at:]
    return tables, marked


def classes(attrs: dict) -> list[str]:
    return attrs.get("class", "").split()


def parse_box_score(html: str) -> dict:
    """Game and team totals of a box score page, or the ``reason`` why it is unusable."""
    tables, marked = page_tables(html, "scorebox")
    if len(marked) != 1:
        return {"reason": "no_scorebox" if not marked else "several_scoreboxes"}
    box = marked[0]
    try:
        game = {"game_id": int(box["data-game"]), "league": box["data-league"], "season": int(box["data-season"]),
                "date": date.fromisoformat(box["data-date"].strip())}
    except (KeyError, ValueError):
        return {"reason": "unreadable_scorebox"}
    if not game["league"] or abs(game["game_id"]) >= 1 << 63 or abs(game["season"]) >= 1 << 31:
        return {"reason": "unreadable_scorebox"}
    teams = []
    for attrs, rows in tables:
        if "game-basic" in classes(attrs):
            totals = [cells for row, cells in rows if "totals" in classes(row)]
            if len(totals) != 1:
                return {"reason": "no_single_totals_row"}
            stats = {attributes(a).get("data-stat", ""): float(text) for a, text in totals[0] if _NUMBER.fullmatch(text.strip())}
            teams.append({"team": attrs.get("data-team", ""), "stats": list(stats.items())})
    if len(teams) != 2:
        return {"reason": f"{len(teams)}_team_tables"}
    if not all(t["team"] for t in teams) or teams[0]["team"] == teams[1]["team"]:
        return {"reason": "teams_not_told_apart"}
    if not all("pts" in dict(t["stats"]) for t in teams):
        return {"reason": "no_score"}
    return game | {"teams": teams}


def parse_schedule(html: str) -> list[dict]:
    """Games of a schedule page that have no score yet: date, visitor and home team."""
    games = []
    for _, rows in page_tables(first_inner_html(html, "#all_schedule") or "")[0]:
        names = None
        for _, cells in rows:
            texts = [unescape(text).strip() for _, text in cells]
            if {"Date", "Visitor", "Home"} <= set(texts) and texts.count("PTS") == 2:
                names = texts
            elif names and len(texts) >= len(names) - names[::-1].index("PTS"):
                if any(text for name, text in zip(names, texts) if name == "PTS"):
                    continue
                found = dict(zip(names, texts))
                try:
                    day = datetime.strptime(found["Date"], "%a, %b %d, %Y").date()
                except ValueError:
                    continue
                games.append({"date": day, "visitor": found["Visitor"], "home": found["Home"]})
    return games


_TEAM = pa.struct([("team", pa.string()), ("stats", pa.map_(pa.string(), pa.float64()))])
_BOX_SCORE = pa.struct([("reason", pa.string()), ("game_id", pa.int64()), ("league", pa.string()), ("season", pa.int32()),
                        ("date", pa.date32()), ("teams", pa.list_(_TEAM))])
_SCHEDULED = pa.list_(pa.struct([("date", pa.date32()), ("visitor", pa.string()), ("home", pa.string())]))


def box_score(html: Column) -> Column:
    """Column with ``parse_box_score`` of each page."""
    @F.arrow_udf("struct<reason:string,game_id:long,league:string,season:int,date:date,"
                 "teams:array<struct<team:string,stats:map<string,double>>>>")
    def parsed(pages: pa.Array) -> pa.Array:
        return pa.array([parse_box_score(p.as_py() or "") for p in pages], _BOX_SCORE)

    return parsed(html)


def scheduled_games(html: Column) -> Column:
    """Column with ``parse_schedule`` of each page."""
    @F.arrow_udf("array<struct<date:date,visitor:string,home:string>>")
    def parsed(pages: pa.Array) -> pa.Array:
        return pa.array([parse_schedule(p.as_py() or "") for p in pages], _SCHEDULED)

    return parsed(html)
