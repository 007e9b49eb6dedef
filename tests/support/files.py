"""Text file helpers for testing the file-to-file jobs."""

from __future__ import annotations

from pathlib import Path


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write files byte for byte under ``directory`` and return its path."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_report_text(directory: Path) -> str:
    """Concatenate a report's part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(directory.glob("part-*"))
    ).decode()
