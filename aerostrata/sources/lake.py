"""Directory layout of the data lake's layers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """The bronze, silver, gold and audit paths for one feed."""

    bronze: str
    silver: str
    gold: str
    audit: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(
            f"{root}/bronze/flights",
            f"{root}/silver/flights",
            f"{root}/gold/flights",
            f"{root}/audit",
        )
