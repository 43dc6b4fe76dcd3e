"""Reference implementations of the spatial and temporal joins, using all-pairs comparison."""

from collections import Counter
from datetime import timedelta

from tests.brute_force.common import (
    distance_km,
    group_by,
    is_located,
    is_valid,
    micros,
    select_fields,
)


def near_pairs(tables: dict, radius_km: float = 100) -> list[dict]:
    ports = list(filter(is_located, tables["ports"]))
    return [
        {
            **select_fields(quake, ["unid", "time", "mag"]),
            "port_no": port["port_no"],
            "distance_km": distance,
        }
        for quake in filter(is_located, tables["earthquakes"])
        for port in ports
        if (distance := distance_km(quake, port)) <= radius_km
    ]


def nearest_port(tables: dict) -> list[dict]:
    ports = list(filter(is_located, tables["ports"]))
    rows = []
    for quake in tables["earthquakes"]:
        row = {
            "unid": quake["unid"],
            "port_no": None,
            "port_name": None,
            "distance_km": None,
        }
        if ports and is_located(quake):
            port = min(
                ports,
                key=lambda port: (round(distance_km(quake, port), 7), port["port_no"]),
            )
            row |= {
                **select_fields(port, ["port_no", "port_name"]),
                "distance_km": distance_km(quake, port),
            }
        rows.append(row)
    return rows


def exposure(tables: dict) -> list[dict]:
    by_port = group_by(near_pairs(tables), lambda pair: pair["port_no"])
    rows = []
    for port in tables["ports"]:
        quakes = by_port[port["port_no"]]
        ranked_quakes = sorted(
            (q for q in quakes if is_valid(q["mag"])),
            key=lambda q: (-q["mag"], q["unid"]),
        )
        rows.append(
            {
                "port_no": port["port_no"],
                "quakes": len(quakes),
                "strong_quakes": sum(quake["mag"] >= 5 for quake in ranked_quakes),
                "max_mag": ranked_quakes[0]["mag"] if ranked_quakes else None,
                "strongest_unid": ranked_quakes[0]["unid"] if ranked_quakes else None,
                "last_time": max(
                    (quake["time"] for quake in quakes if quake["time"]), default=None
                ),
            }
        )
    return rows


def duplicate_groups(tables: dict, seconds: float = 16, km: float = 100) -> list[dict]:
    unvisited = [
        quake for quake in tables["earthquakes"] if is_located(quake) and quake["time"]
    ]
    max_time_gap = timedelta(seconds=seconds)
    rows = []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            match_mask = [
                abs(q["time"] - member["time"]) <= max_time_gap
                and distance_km(q, member) <= km
                for q in unvisited
            ]
            group += [
                quake
                for quake, is_match in zip(unvisited, match_mask, strict=True)
                if is_match
            ]
            unvisited = [
                quake
                for quake, is_match in zip(unvisited, match_mask, strict=True)
                if not is_match
            ]
        preferred = min(
            group,
            key=lambda q: (
                not q["lastupdate"],
                -(micros(q["lastupdate"]) or 0),
                q["unid"],
            ),
        )
        group_fields = {
            "group_id": min(quake["unid"] for quake in group),
            "group_size": len(group),
        }
        rows += [
            {"unid": q["unid"], **group_fields, "is_preferred": q is preferred}
            for q in group
            if len(group) > 1
        ]
    return rows


def aftershock_sequences(tables: dict) -> list[dict]:
    quakes = [
        q
        for q in tables["earthquakes"]
        if is_located(q) and q["time"] and is_valid(q["mag"])
    ]
    strong_quakes = sorted(
        (q for q in quakes if q["mag"] >= 4),
        key=lambda q: (-micros(q["time"]), q["unid"]),
    )
    lineage_by_unid = {}
    for quake in sorted(quakes, key=lambda quake: quake["time"]):
        candidates = (
            other["unid"]
            for other in strong_quakes
            if other["mag"] > quake["mag"]
            and timedelta(0) < quake["time"] - other["time"] <= timedelta(hours=168)
            and distance_km(quake, other) <= 50
        )
        parent_unid = next(candidates, None)
        parent_lineage = lineage_by_unid.get(
            parent_unid, {"main_unid": quake["unid"], "generation": -1}
        )
        lineage = {
            "parent_unid": parent_unid,
            "main_unid": parent_lineage["main_unid"],
            "generation": parent_lineage["generation"] + 1,
        }
        lineage_by_unid[quake["unid"]] = {"unid": quake["unid"], **lineage}
    sequence_sizes = Counter(row["main_unid"] for row in lineage_by_unid.values())
    return [
        {**row, "sequence_size": sequence_sizes[row["main_unid"]]}
        for row in lineage_by_unid.values()
    ]
