"""Atomic writes to a directory that already contains files.

Each write has a sequential ID, which its tasks include in their output file names. The write
becomes visible when a single empty commit marker is created in ``_writes``, so the commit cost is
independent of the number of files. Readers filter out uncommitted files by name. Only one writer
may use a directory at a time.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from rowtide.storage.locations import Location

_FILE_PREFIX = "part-w"


def file_prefix(write_id: int) -> str:
    """Return the file name prefix for a write."""
    return f"{_FILE_PREFIX}{write_id:010d}"


def is_from_write(write_id: int) -> Column:
    """Return a predicate matching rows read from the given write's files."""
    return col("_metadata.file_name").startswith(file_prefix(write_id))


class WriteLogHead(NamedTuple):
    """The IDs of the latest committed write, the latest rewrite and all uncommitted writes."""

    number: int
    rewrite: int
    uncommitted: tuple[int, ...]

    def is_visible(self) -> Column:
        """Return a predicate matching committed rows. Spark prunes other files without opening them."""
        file_name = col("_metadata.file_name")
        is_hidden = file_name.startswith(_FILE_PREFIX) & (
            file_name >= file_prefix(self.number + 1)
        )
        for write_id in self.uncommitted:
            is_hidden |= is_from_write(write_id)
        return ~is_hidden


class WriteLog:
    """A directory's commit log, stored as ``open-N``, ``lost-N`` and ``done-N-REWRITE-TOKEN`` markers."""

    def __init__(self, folder: Location):
        self.location = folder / "_writes"
        self._folder = folder

    def head(self) -> WriteLogHead:
        """Read the current commit state with a single directory listing."""
        markers = self._markers()
        commits = {
            write_id: suffix for status, write_id, suffix in markers if status == "done"
        }
        last_commit_id = max(commits, default=0)
        last_rewrite_id = (
            int(commits[last_commit_id].partition("-")[0]) if commits else 0
        )
        return WriteLogHead(
            last_commit_id,
            last_rewrite_id,
            tuple({n for _, n, _ in markers} - commits.keys()),
        )

    def has(self, token: str) -> bool:
        """Return whether a write was committed with this idempotency token, such as a batch ID."""
        tokens = (
            suffix.partition("-")[2]
            for status, _, suffix in self._markers()
            if status == "done"
        )
        return token in tokens or (self.location / "retired" / token).exists()

    def begin(self) -> int:
        """Start a new write and return its ID."""
        head = self.head()
        self._retire_markers(head)
        write_id = max((head.number, *head.uncommitted)) + 1
        (self.location / f"open-{write_id}").touch()
        return write_id

    def commit(
        self, write_id: int, token: str | None = None, is_rewrite: bool = False
    ) -> None:
        """Commit a write, making it visible to readers."""
        last_rewrite_id = write_id if is_rewrite else self.head().rewrite
        (
            self.location
            / f"done-{write_id}-{last_rewrite_id}-{token or f'write-{write_id}'}"
        ).touch()

    def writer_options(self, write_id: int) -> dict[str, str]:
        """Return the writer options that include the write ID in output file names."""
        return {
            "mapreduce.output.basename": file_prefix(write_id),
            # Prevents the committer from picking up leftover task output from an interrupted write.
            "mapreduce.job.application.attempt.id": str(write_id),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }

    def set_aside_uncommitted(self, subdir_glob: str = "") -> None:
        """Clean up files from interrupted writes under ``subdir_glob``, which is empty or ends in ``/``."""
        for write_id in self.head().uncommitted:
            if (marker := self.location / f"open-{write_id}").exists():
                for file in self._folder.glob(
                    f"{subdir_glob}{file_prefix(write_id)}-*"
                ):
                    self.set_aside(file)
                marker.move_to(self.location / f"lost-{write_id}")

    def set_aside(self, file: Location) -> None:
        """Delete a file if this run created its directory; otherwise move it to ``replaced_files``."""
        if file.is_own:
            file.discard()
        else:
            file.move_to(
                self.replaced_files / file.path.removeprefix(f"{self._folder.path}/")
            )

    @property
    def replaced_files(self) -> Location:
        """The directory that retains replaced files until the owner deletes them. Readers ignore it."""
        return self._folder / "_replaced"

    def _markers(self) -> list[tuple[str, int, str]]:
        parts = (name.split("-", 2) for name in self.location.names() if "-" in name)
        return [
            (status, int(write_id), "".join(suffix))
            for status, write_id, *suffix in parts
        ]

    def _retire_markers(self, head: WriteLogHead) -> None:
        """Archive old markers to keep the directory listing small.

        Open markers are moved first so that a committed write is never mistaken for an interrupted one.
        """
        archive_dir = self.location / "retired"
        for status, write_id, suffix in sorted(self._markers(), reverse=True):
            if status == "open" and write_id not in head.uncommitted:
                (self.location / f"open-{write_id}").move_to(
                    archive_dir / f"open-{write_id}"
                )
            elif status == "done" and write_id < head.number:
                (self.location / f"done-{write_id}-{suffix}").move_to(
                    archive_dir / suffix.partition("-")[2]
                )
