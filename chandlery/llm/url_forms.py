"""URL host and path normalization, following RFC 3986, section 6.2.2.

Many equivalent URLs refer to the same page, so rules would be easy to bypass without normalization.
"""

import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

TO_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Characters that have the same meaning whether or not they are percent-encoded.
_UNRESERVED_CHARS = f"{ascii_letters}{digits}-._~"
_PERCENT_ESCAPE_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
_PORT_PATTERN = re.compile(r":[0-9]*+\Z")


def normalize_host(authority: str) -> str:
    """Strip the userinfo, port and trailing dot, decode unreserved characters and lowercase ASCII."""
    host = _PORT_PATTERN.sub("", authority.rpartition("@")[2])
    return _decode_unreserved(host).removesuffix(".").translate(TO_LOWER_CASE)


def normalize_path(path: str) -> str:
    """Decode unreserved characters and resolve `.` and `..` segments. An empty path becomes `/`."""
    path = _decode_unreserved(path)
    if "/." not in path:
        return path or "/"
    if path.endswith(("/.", "/..")):
        path += "/"
    segments = []
    for segment in path.split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    return "/" + "/".join(segments)


def _decode_unreserved(text: str) -> str:
    """Decode percent-encoded unreserved characters in a single pass.

    All other escapes, including malformed ones, are left unchanged.
    """

    def decode_escape(escape: re.Match) -> str:
        character = chr(int(escape[1], 16))
        return character if character in _UNRESERVED_CHARS else escape[0]

    return _PERCENT_ESCAPE_PATTERN.sub(decode_escape, text)
