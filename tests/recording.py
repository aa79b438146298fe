"""Test helper that records executor-side callback invocations as JSON files in a directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from pathlib import Path


class CallRecorder:
    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self._folder = folder

    def callback(self) -> Callable[[object, list[str]], object]:
        folder = self._folder
        return lambda *args: (folder / uuid.uuid4().hex).write_text(json.dumps(args))

    def calls(self) -> list[tuple]:
        return sorted(
            tuple(json.loads(path.read_text())) for path in self._folder.iterdir()
        )
