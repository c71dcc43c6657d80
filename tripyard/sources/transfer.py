"""Download a single URL to shared storage. Runs on executors.

This module is pickled by value, so the library does not need to be installed on executors.
It must therefore not import anything else from the library.
"""

import hashlib
import http.client
import io
import re
import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

from pyarrow import fs
from pyspark import cloudpickle

TIMEOUT_SECONDS = 60
_BUFFER_BYTES = 2**20


class Response(NamedTuple):
    """An HTTP response. ``status`` is None if the connection failed; ``length`` is None without a Content-Length."""

    status: int | None
    length: int | None = None
    body: BinaryIO | None = None


def open_url(url: str) -> Response:
    """Request ``url``. Failures are returned as a response rather than raised, so the caller controls retries."""
    try:
        http_response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error:
        return Response(error.code)
    except (OSError, ValueError, http.client.HTTPException):
        return Response(None)
    length = http_response.headers.get("Content-Length", "")
    return Response(
        http_response.status or 200,
        int(length) if length.isdigit() else None,
        http_response,
    )


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and path."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_complete_body(response: Response) -> bytes | None:
    """Return the full response body, or None if the request failed or the body was truncated."""
    if response.status != 200 or response.body is None:
        return None
    with response.body, io.BytesIO() as buffer:
        copy_result = _copy(response.body, buffer)
        return (
            buffer.getvalue()
            if copy_result and response.length in (None, copy_result["n_bytes"])
            else None
        )


def download(url: str, responses: Iterable[Response], staging_dir: str) -> dict:
    """Write the first complete response to ``staging_dir`` and return the result of the last attempt made."""
    result = {}
    for attempt, response in enumerate(responses, start=1):
        result = {
            "url": url,
            "attempts": attempt,
            **_stage_response(url, response, staging_dir),
        }
        if result["outcome"] == "ok":
            break
    return result


def _stage_response(url: str, response: Response, staging_dir: str) -> dict:
    """Stream the body to a hidden temp file and rename it when complete, so no reader or retry sees a partial file."""
    if response.status != 200:
        return {"outcome": "no_response" if response.status is None else "http_error"}
    if response.body is None:
        return {"outcome": "truncated"}
    filesystem, root = open_storage(staging_dir)
    subfolder, file_name = _staged_name(url)
    filesystem.create_dir(f"{root}/{subfolder}")
    temp_path = f"{root}/{subfolder}/.{uuid.uuid4().hex}.partial"
    with response.body, filesystem.open_output_stream(
        temp_path, compression=None
    ) as sink:
        copy_result = _copy(response.body, sink)
    if copy_result is None or response.length not in (None, copy_result["n_bytes"]):
        filesystem.delete_file(temp_path)
        return {"outcome": "truncated"}
    filesystem.move(temp_path, f"{root}/{subfolder}/{file_name}")
    return {
        "outcome": "ok",
        "path": f"{staging_dir}/{subfolder}/{file_name}",
        **copy_result,
    }


def _copy(body: BinaryIO, sink: BinaryIO) -> dict | None:
    """Copy ``body`` to ``sink`` and return its size and SHA-256 digest, or None if the connection was lost."""
    digest, n_bytes = hashlib.sha256(), 0
    while True:
        try:
            chunk = body.read(_BUFFER_BYTES)
        except (OSError, http.client.HTTPException):
            return None
        if not chunk:
            return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}
        sink.write(chunk)
        digest.update(chunk)
        n_bytes += len(chunk)


def _staged_name(url: str) -> tuple[str, str]:
    """Return a subfolder and a file name unique to ``url``. The suffix is preserved because it determines the codec."""
    digest = hashlib.sha256(url.encode()).hexdigest()
    last_segment = re.split(r"[?#]", url)[0].rsplit("/", 1)[-1]
    return (
        digest[:2],
        f"{digest[:32]}-{re.sub(r'[^A-Za-z0-9_.-]', '_', last_segment)[-100:]}",
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
