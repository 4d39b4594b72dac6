"""A synthetic nine-row feed and route list, with hand-calculated daily and hourly summaries."""

from __future__ import annotations

from pathlib import Path

FEED = """\
date,time,route_code,duration,distance,temp,realfeel,humidity,rsi_flag,aqi
2024-01-01,08:00:00,A,10,1.00,21.50,22.00,60.00,N,80.00
2024-01-01,08:59:59,A,20,1.00,22.00,23.00,58.00,N,85.00
2024-01-01,09:00:00,A,,2.00,23.00,24.00,55.00,Y,90.00
2024-01-01,23:59:59,B,,,,,,,
2024-01-02,08:30:00,A,45,1.50,20.00,20.00,70.00,Y,60.00
2024-01-02,00:00:00,Z,7,3.25,18.00,18.00,75.00,N,40.00
2024-01-02,00:10:00,,5,0.50,18.00,18.00,75.00,N,40.00
2024-01-02,,B,30,9.99,19.00,19.00,72.00,N,45.00
not-a-date,10:00:00,A,99,9.00,25.00,26.00,50.00,N,95.00
"""
FEED_ROWS = [tuple(line.split(",")) for line in FEED.splitlines()[1:]]

ROUTES_CSV = """\
route_code,label_full,label_short,map_link,accuweather_station
A,"North Gate, via Ring Road",North,https://example.invalid/a,ST1
B,Lake to Airport,Lake,https://example.invalid/b,ST2
C,Unused Route,Unused,https://example.invalid/c,ST1
"""
NORTH = "North Gate, via Ring Road"
LAKE = "Lake to Airport"

EXPECTED_DAILY = [
    ("2024-01-01", "A", NORTH, 3, 15.0, 10, 20, 1.333333),
    ("2024-01-01", "B", LAKE, 1, None, None, None, None),
    ("2024-01-02", None, None, 1, 5.0, 5, 5, 0.5),
    ("2024-01-02", "A", NORTH, 1, 45.0, 45, 45, 1.5),
    ("2024-01-02", "B", LAKE, 1, 30.0, 30, 30, 9.99),
    ("2024-01-02", "Z", None, 1, 7.0, 7, 7, 3.25),
]
EXPECTED_HOURLY = [
    (None, None, 0, 1, 5.0, 5, 5),
    ("A", NORTH, 8, 3, 25.0, 10, 45),
    ("A", NORTH, 9, 1, None, None, None),
    ("B", LAKE, None, 1, 30.0, 30, 30),
    ("B", LAKE, 23, 1, None, None, None),
    ("Z", None, 0, 1, 7.0, 7, 7),
]


def write_routes_csv(parent_dir: Path, text: str = ROUTES_CSV) -> str:
    routes_dir = parent_dir / "route_list"
    routes_dir.mkdir(exist_ok=True)
    (routes_dir / "routes.csv").write_text(text)
    return str(routes_dir)


def write_feed_csv(parent_dir: Path, text: str = FEED, name: str = "feed.csv") -> str:
    (parent_dir / name).write_text(text)
    return (parent_dir / name).as_uri()
