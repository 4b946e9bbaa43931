"""Path comparison used to refuse writes that would destroy their own input."""

from __future__ import annotations

import os
from urllib.parse import urlparse


def _normalise(path: str) -> tuple[str, str]:
    parsed = urlparse(path)
    scheme = parsed.scheme or "file"
    if scheme == "file":
        local = parsed.path if parsed.scheme else path
        return scheme, os.path.realpath(local).rstrip("/") or "/"
    return f"{scheme}://{parsed.netloc}", parsed.path.rstrip("/") or "/"


def paths_overlap(a: str, b: str) -> bool:
    """True when one path equals or contains the other, by whole components."""
    sa, pa = _normalise(a)
    sb, pb = _normalise(b)
    if sa != sb:
        return False
    return pa == pb or pa.startswith(pb + "/") or pb.startswith(pa + "/")
