"""Small JSON documents persisted across runs: table versions, progress markers and reports."""

import json
from bisect import bisect_left
from typing import Any, Generic, TypeVar

from lakeproducts.dates import utc_now
from lakeproducts.errors import ConcurrentWriteError
from lakeproducts.storage.files import Location

T = TypeVar("T")


class AppendOnlyLog:
    """An append-only log of JSON records, one per file, numbered consecutively from 1."""

    def __init__(self, folder: Location, prefix: str = ""):
        self.folder = folder
        self._prefix = prefix

    def file(self, number: int) -> Location:
        """Return the location of the record with this number."""
        return self.folder / f"{self._prefix}{number:010d}.json"

    def last_number(self) -> int:
        """Return the latest record number, or 0. Exponential search avoids a slow file listing."""
        upper = 1
        while not self._is_free(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_free) - 1

    def read(self, number: int) -> dict[str, Any]:
        """Read the record with this number."""
        return json.loads(self.file(number).read_text())

    def write(self, number: int, record: dict[str, Any]) -> Location:
        """Write a record, raising `ConcurrentWriteError` if its number is already in use."""
        text = json.dumps(record, ensure_ascii=False, indent=1)
        try:
            return self.folder.put_text(self.file(number).name, text)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} already has record {number}"
            ) from error

    def append(self, record: dict[str, Any]) -> Location:
        """Append a record to the end of the log."""
        return self.write(self.last_number() + 1, record)

    def _is_free(self, number: int) -> bool:
        return not self.file(number).exists()


class ProgressMarker(Generic[T]):
    """A load's high-water mark. It is set last, so an interrupted run is retried in full."""

    def __init__(self, folder: Location, initial: T):
        self.folder = folder
        self.initial = initial
        self._ledger = AppendOnlyLog(folder)

    def get(self) -> T:
        """Return the latest stored value, or the initial value if none has been stored."""
        number = self._ledger.last_number()
        return self._ledger.read(number)["value"] if number else self.initial

    def set(self, value: T) -> None:
        """Store a new value."""
        self._ledger.append({"value": value, "stored_at": utc_now().isoformat()})
