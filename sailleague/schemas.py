"""Target table schemas, their rules and foreign keys.

These mirror the relational schema the league loads into: keys, NOT NULL
columns, text lengths and unique rules, and the foreign keys with their
cascading deletes.  Parquet does not enforce any of them, so the maintenance
jobs audit them instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Spark DDL of the built tables.
TABLE_SCHEMAS = {
    "clubs": "club_id long, name string",
    "club_codes": "code string, name string, loaded_at timestamp",
    "club_variants": "variant_id long, code string, code_key string, name string, club_id long",
    "sailors": "sailor_id long, first_name string, last_name string, email string, boat_role string, "
    "joined_on date, licence_no string, insurance_no string",
    "regattas": "regatta_id long, name string, league string, city string, round_no int, season int",
    "races": "race_id long, regatta_id long, race_no int, is_final boolean",
    "appearances": "appearance_id long, sailor_id long, regatta_id long, variant_id long, "
    "regatta_place int, training string",
    "race_results": "result_id long, race_id long, variant_id long, place decimal(5,2), penalty int, boat_no string",
    "regatta_results": "id long, regatta_id long, variant_id long, place int, created_at timestamp",
}


@dataclass(frozen=True)
class TableRules:
    """Rules of one target table."""

    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()


# Rules of the target schema, in our column names.
TABLE_RULES = {
    "clubs": TableRules(("club_id",), ("name",), {"name": 100}),
    "club_variants": TableRules(("variant_id",), ("code", "name", "club_id"), {"code": 30, "name": 100}),
    "club_codes": TableRules(("code",), (), {"code": 10, "name": 100}),
    "sailors": TableRules(
        ("sailor_id",), (),
        {"first_name": 50, "last_name": 50, "email": 100, "boat_role": 50, "licence_no": 50, "insurance_no": 50},
    ),
    "regattas": TableRules(("regatta_id",), (), {"name": 100, "league": 50, "city": 100}),
    "races": TableRules(("race_id",), ("regatta_id",), {}),
    "appearances": TableRules(("appearance_id",), ("sailor_id", "regatta_id", "variant_id"), {"training": 20}),
    "race_results": TableRules(("result_id",), ("race_id", "variant_id"), {"boat_no": 50}),
    "regatta_results": TableRules(
        ("id",), ("regatta_id", "variant_id", "place"), {}, (("regatta_id", "variant_id"),)
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column} -> {self.parent}"


# Foreign keys, each with ON DELETE CASCADE in the target schema.
FOREIGN_KEYS = (
    ForeignKey("club_variants", "club_id", "clubs", "club_id"),
    ForeignKey("races", "regatta_id", "regattas", "regatta_id"),
    ForeignKey("appearances", "sailor_id", "sailors", "sailor_id"),
    ForeignKey("appearances", "regatta_id", "regattas", "regatta_id"),
    ForeignKey("appearances", "variant_id", "club_variants", "variant_id"),
    ForeignKey("race_results", "race_id", "races", "race_id"),
    ForeignKey("race_results", "variant_id", "club_variants", "variant_id"),
    ForeignKey("regatta_results", "regatta_id", "regattas", "regatta_id"),
    ForeignKey("regatta_results", "variant_id", "club_variants", "variant_id"),
)
