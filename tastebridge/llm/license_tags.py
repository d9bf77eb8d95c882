"""Parse the ``SPDX-License-Identifier`` tags that declare licenses in source files.

Punctuation is significant (``MIT-0`` is not ``MIT``), so these tags cannot be matched with word-level templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

_IDENTIFIER = rb"[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?"
_TAG = re.compile(
    rb"\bSPDX-License-Identifier:[ \t(]*+(%b(?:[ \t)]++(?:OR|AND|WITH)[ \t(]++%b)*+)"
    % (_IDENTIFIER, _IDENTIFIER)
)
_EXCEPTION = re.compile(rb"\bWITH[ \t(]++%b" % _IDENTIFIER)
# License families whose versions share one label.
_FAMILY = re.compile(
    r"(apache|mpl|[al]?gpl|gfdl|artistic|cc0|cc-by(?:-nc)?(?:-sa|-nd)?)-[0-9.]+(?:-only|-or-later)?"
)


def find_license_tags(text: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, label)`` for every license in each SPDX tag, using the tag's byte offsets.

    The label is the full lowercase identifier or its family name. License exceptions after ``WITH`` are skipped.
    """
    for tag_match in _TAG.finditer(text) if b"SPDX-" in text else ():
        for identifier in re.findall(_IDENTIFIER, _EXCEPTION.sub(b"", tag_match[1])):
            if identifier not in (b"OR", b"AND"):
                license_id = identifier.decode().lower().removesuffix("+")
                yield *tag_match.span(), (
                    family[1]
                    if (family := _FAMILY.fullmatch(license_id))
                    else license_id
                )
