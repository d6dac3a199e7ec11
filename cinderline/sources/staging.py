"""Staging datasets stored at fixed paths for external tools and fully overwritten on each write."""

import threading
from collections.abc import Callable

from cinderline.sources.folders import Folder

RAW_OBSERVATIONS = "raw_focos.csv"
CURATED_OBSERVATIONS = "curated_focos.csv"
RAW_WEATHER = "raw_clima.json"
CURATED_WEATHER = "curated_clima.json"

_STAGE_METADATA_FILE = "_stage.json"
_SWAP_LOCK = threading.Lock()
# Names of the files written by this application, keyed by temporary folder name.
_written_here: dict[str, list[str]] = {}


class StagingArea:
    """A folder of staging datasets that may also contain the caller's own files.

    Each dataset is written to a hidden temporary folder and renamed into place, so a failed write leaves the previous
    version intact. The previous version is deleted only if this application wrote all of its files; otherwise it is
    archived under `_replaced`.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def path(self, name: str) -> str:
        return self.folder.child(name).path

    def _record(self, name: str) -> dict[str, str]:
        return (
            self.folder.child(name).read_record(_STAGE_METADATA_FILE)
            if self.folder.has(f"{name}/{_STAGE_METADATA_FILE}")
            else {}
        )

    def written_by(self, name: str) -> str | None:
        """Return the ID of the run that wrote a dataset, or None if the dataset is missing or incomplete."""
        return (
            self._record(name).get("run")
            if self.folder.has(f"{name}/_SUCCESS")
            else None
        )

    def replace(self, name: str, write_fn: Callable[[str], None], run_id: str) -> str:
        """Write a dataset to a temporary folder with `write_fn`, swap it into place and return its final path."""
        temp_folder = self.folder.unique_child(".draft")
        write_fn(temp_folder.path)
        temp_folder.write_record(
            _STAGE_METADATA_FILE, {"run": run_id, "draft": temp_folder.name}
        )
        with _SWAP_LOCK:
            _written_here[temp_folder.name] = temp_folder.names("*")
            if self.folder.has(name):
                self._clear(name)
            temp_folder.move_to(self.folder.child(name))
        return self.path(name)

    def _clear(self, name: str) -> None:
        dataset_folder = self.folder.child(name)
        if _written_here.pop(
            self._record(name).get("draft"), None
        ) == dataset_folder.names("*"):
            file_system, path = dataset_folder.hadoop_path()
            file_system.delete(path, True)
        else:
            archive_folder = self.folder.child("_replaced")
            archive_folder.create()
            dataset_folder.move_to(archive_folder.unique_child(name))
