"""Fault injection that simulates a cluster failure in the middle of a write."""

import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from tillhouse.sources.files import write_text
from tillhouse.sources.folder import TableFolder


@contextmanager
def stopped_while_writing(table: str):
    """Inject a write failure and assert that the enclosed block raises it.

    The table or metadata file whose path suffix matches the `table` regex is left partially written.
    """
    original_write = TableFolder.write
    original_write_note = TableFolder.write_note

    def failing_write(folder, name, *args, **kwargs):
        written_df = original_write(folder, name, *args, **kwargs)
        if re.search(f"/{table}$", folder.path(name)):
            Path(folder.path(name), "_SUCCESS").unlink()
            raise InterruptedError("stopped on purpose")
        return written_df

    def failing_write_note(folder, name, note):
        if re.search(f"/{table}$", folder.path(name)):
            write_text(folder.spark, folder.path(name), "{")
            raise InterruptedError("stopped on purpose")
        original_write_note(folder, name, note)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableFolder, "write", failing_write)
        patch.setattr(TableFolder, "write_note", failing_write_note)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
