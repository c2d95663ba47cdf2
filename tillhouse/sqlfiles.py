"""Loader for the queries' reference SQL definitions, stored in each package's ``sql`` directory.

Each definition specifies a query's expected result in DuckDB SQL, written for clarity rather than scale. The tests
validate the Spark code against them. A file may begin with these header comments:

    -- uses: the other definitions it depends on and reads as tables
    -- open: the query columns it omits because their values are unspecified, such as load timestamps

A dependency of the form ``name@variant`` is the definition ``name`` evaluated with the table overrides in the file
``variant``. It is referenced in SQL as ``name_variant``.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlFiles:
    """SQL definitions under the given root directories (default: this package), keyed by file name."""

    def __init__(self, *roots: Path):
        roots = roots or (Path(__file__).parent,)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for root in roots
            for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def open_columns(self, name: str) -> list[str]:
        return self._listed(name, "open")

    def statement(self, name: str) -> str:
        """Build a single statement over the raw tables, with the definition and its transitive dependencies as CTEs."""
        name, _, variant = name.partition("@")
        ctes = [self._texts[variant]] if variant else []
        for dependency in self._closure(name):
            body = (
                self.statement(dependency)
                if "@" in dependency
                else self._texts[dependency]
            )
            ctes.append(f"{dependency.replace('@', '_')} AS MATERIALIZED (\n{body})")
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _closure(self, name: str) -> list[str]:
        direct_deps = [] if "@" in name else self._listed(name, "uses")
        return list(
            dict.fromkeys(
                [
                    *(
                        dep
                        for direct_dep in direct_deps
                        for dep in self._closure(direct_dep)
                    ),
                    name,
                ]
            )
        )

    def _listed(self, name: str, header: str) -> list[str]:
        lines = re.findall(rf"^-- {header}: (.*)$", self._texts[name], re.MULTILINE)
        return [item for line in lines for item in line.split(", ")]
