"""Archives unpacked member by member.  Their contents are made up, and some are damaged on purpose."""

from __future__ import annotations

import io
import zipfile

import pytest

from idsift.functions import imaging

METHODS = [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]


def zipped(members: dict[str, bytes], method: int) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name, content, method)
    return buffer.getvalue()


def test_truncated_jpeg_counts_as_undecodable():
    with pytest.raises(imaging.UndecodableImage):
        imaging.decode_rgb(b"\xff\xd8\xff\xe0\x00\x10JFIF\x00" + b"\x01" * 200)
