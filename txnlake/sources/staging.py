"""Staged commits that replace a directory's contents only after the new data is fully written.

Spark's overwrite mode deletes before it writes, so an interrupted job, or a plan that reads the
same path, loses the table. Here new files are written to a hidden staging directory and then
renamed into place. Replaced files are archived under ``_replaced``; nothing is deleted.
"""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from txnlake.sources.files import Folder

REPLACED_DIR = "_replaced"
_STAGING_DIR = "_staged"
_COMMIT_MANIFEST_FILE = "_switch.json"


def generate_staging_name() -> str:
    return f"{_STAGING_DIR}/{uuid.uuid4().hex}"


def switch(
    folder: Folder,
    replaced_names: Iterable[str],
    staged_moves: Iterable[tuple[str, str]],
) -> None:
    """Archive ``replaced_names``, then apply each (source, destination) rename in ``staged_moves``.

    The renames are first recorded in a manifest, so :func:`complete_pending_commit` can finish an
    interrupted commit.
    """
    archive_dir = (
        f"{REPLACED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    archive_moves = [
        (name, f"{archive_dir}/{name}")
        for name in replaced_names
        if folder.exists(name)
    ]
    folder.create_json(
        _COMMIT_MANIFEST_FILE,
        {"archive": archive_dir, "moves": [*archive_moves, *staged_moves]},
    )
    complete_pending_commit(folder)


def complete_pending_commit(folder: Folder) -> None:
    """Apply the renames in the pending commit manifest, if there is one.

    The renames are idempotent, so a reader may call this while the writer is still committing.
    """
    if not folder.exists(_COMMIT_MANIFEST_FILE):
        return
    manifest = folder.read_json(_COMMIT_MANIFEST_FILE)
    folder.make(manifest["archive"])
    for source, destination in manifest["moves"]:
        folder.move_once(source, destination)
    folder.move_once(
        _COMMIT_MANIFEST_FILE, f"{manifest['archive']}/{_COMMIT_MANIFEST_FILE}"
    )


def list_stale_dirs(folder: Folder) -> list[str]:
    """List the archive and staging directories that a retention policy can delete between jobs."""
    hidden_dirs = (REPLACED_DIR, _STAGING_DIR)
    return [
        f"{folder.path}/{parent}/{name}"
        for parent in hidden_dirs
        for name in folder.names(parent)
    ]
