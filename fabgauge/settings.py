"""Plant-wide defaults. Jobs take these as arguments and never read the wall clock."""

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from datetime import datetime

# Default reference time, used as "now" when the caller does not provide one.
AS_OF = datetime(2025, 3, 31, 12)

# Codes shared by the lot database, the inspectors and the process-control loader.
SITE = "350"
PRODUCT_FAMILY = "FAB"
UNKNOWN_PART = "UNKNOWPN"
PLACEHOLDER_PART = "LDアレイ_"
NOT_AVAILABLE = "NA"
PASS_VERDICT = "合格"
FAIL_VERDICT = "不合格"


@dataclass(frozen=True)
class Station:
    """A measurement station, as identified in document headers and file names."""

    name: str
    site: str = SITE
    product_family: str = PRODUCT_FAMILY


@dataclass(frozen=True)
class Destination:
    """Output directories from which the loader reads a job's files. Defaults to the job's folder.

    The layout is independent of the amount of data published. File systems limit the number of
    entries per folder and serialize concurrent writes to it, so large plants should set
    `subfolders`. Batches and manifests are staged in `draft_dir` (by default inside the job's
    folder), provided that it is on the same volume.
    """

    csv_dir: str | None = None
    xml_dir: str | None = None
    subfolders: int = 1
    draft_dir: str | None = None


def apply_overrides(default: object, override: object) -> object:
    """Recursively merge a mapping into a copy of dataclass `default`; else return `override`."""
    if not (is_dataclass(default) and isinstance(override, Mapping)):
        return override
    fields = {
        name: apply_overrides(getattr(default, name), value)
        for name, value in override.items()
    }
    return replace(default, **fields)
