"""The wording of common licenses and of the notices that apply them, as ``(label, template)``.

``[[ ... ]]`` is optional, ``<<one|another>>`` a choice of wordings, and ``<<name:0-9>>`` stands for that many words
of any kind, or with ``*`` as the second number for any number. Case and punctuation do not count. The first choice and
a replaceable region's name serve as examples.
"""

_GRANT = "<<licensed|licenced|released|distributed|published|available>> under [[the terms of]] [[<<the|a|an>>]]"
_LICENSE = "<<license|licence>>"
_VERSION = "[[ [[<<version|v>>]] <<1|2|3|4|v1|v2|v3|v4>> [[<<0|1|5>>]] ]]"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <<work:2-14>>, to deal in the
<<Software|Materials>> without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the <<Software|Materials>>, and to permit persons to whom the
<<Software is|Materials are>> furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all copies
or substantial portions of the <<Software|Materials>>.
THE <<SOFTWARE IS|MATERIALS ARE>> PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<NONINFRINGEMENT|NON-INFRINGEMENT>>.
IN NO EVENT SHALL <<holders:1-12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<SOFTWARE|MATERIALS>> OR THE USE OR OTHER
DEALINGS IN THE <<SOFTWARE|MATERIALS>>.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is hereby
granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND <<holder:1-8>> <<DISCLAIMS|DISCLAIM>> ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<holder:1-8>> BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<bullet:0-1>> Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
<<bullet:0-1>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ADVERTISING = """
<<bullet:0-1>> All advertising materials mentioning features or use of this software must display the following
<<acknowledgement|acknowledgment>>: This product includes software developed by <<holder:1-12>>.
"""
_BSD_NO_ENDORSEMENT = """
<<bullet:0-1>> {} be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_PROTECTED_NAMES = (
    "Neither the <<name|names>> of <<holder:1-12>> nor the names of <<its|their|the|any|other>> contributors may",
    "The <<name|names>> of <<holder:1-12>> may not",
)
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED [[BY <<holders:1-12>>]] "AS IS" AND ANY <<EXPRESS|EXPRESSED>> OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<holders:1-12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will <<holders:1-8>> be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
<<bullet:0-1>> The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an <<acknowledgment|acknowledgement>> in the product documentation
would be appreciated but is not required.
<<bullet:0-1>> Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.
<<bullet:0-1>> This notice may not be removed or altered from any source distribution.
"""
_APACHE_NOTICE = f"""
{_GRANT} Apache [[Software]] [[2 [[.0]] ]] {_LICENSE} {_VERSION} [[(the "License"); you may not use this file except in
compliance with the License.]]
"""
_GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License
[[version <<number:1-2>>]] as published by the Free Software Foundation
"""
_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, <<v.|version>> 2.0."
_LGPL_3_PREAMBLE = """
This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU
General Public License, supplemented by the additional permissions listed below.
"""
_GFDL_NOTICE = """
Permission is granted to copy, distribute and/or modify this <<work:1-3>> under the terms of the GNU Free Documentation
License
"""
_ARTISTIC_PREAMBLE = """
The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright
Holder maintains some semblance of artistic control over the development of the package
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_FAMILY = {"gpl": "", "lgpl": "<<Lesser|Library>>", "agpl": "Affero"}
_CREATIVE_COMMONS_TERMS = {
    "by": "<<BY|Attribution>>",
    "nc": "<<NC|NonCommercial|Non-Commercial>>",
    "nd": "<<ND|NoDerivatives|NoDerivs>>",
    "sa": "<<SA|ShareAlike|Share-Alike>>",
}


def _build_creative_commons_template(terms: str) -> tuple[str, str]:
    """Return the ``(label, template)`` pair for a Creative Commons license.

    A trailing version or the word "license" is required so that CC BY does not match the start of CC BY-NC.
    """
    terms_pattern = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    return (
        f"cc-{terms}",
        f"{_GRANT} <<CC|Creative Commons>> {terms_pattern} <<4.0|3.0|2.5|2.0|1.0|license|licence>>",
    )


TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANT} MIT {_LICENSE}"),
    ("isc", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0bsd", _ISC_GRANT + _ISC_DISCLAIMER),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    *(
        (
            label,
            _BSD_CONDITIONS
            + advertising
            + _BSD_NO_ENDORSEMENT.format(names)
            + _BSD_DISCLAIMER,
        )
        for label, advertising in (
            ("bsd-3-clause", ""),
            ("bsd-4-clause", _BSD_ADVERTISING),
        )
        for names in _BSD_PROTECTED_NAMES
    ),
    ("zlib", _ZLIB),
    ("apache", _APACHE_NOTICE),
    ("mpl", _MOZILLA_NOTICE),
    ("mpl", f"{_GRANT} Mozilla Public {_LICENSE} {_VERSION}"),
    *((label, _GNU_NOTICE.format(variant)) for label, variant in _GNU_FAMILY.items()),
    *(
        (label, f"{_GRANT} GNU {variant} General Public {_LICENSE} {_VERSION}")
        for label, variant in _GNU_FAMILY.items()
    ),
    *map(
        _build_creative_commons_template,
        ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"),
    ),
    ("cc0", f"{_GRANT} <<CC0|Creative Commons Zero>> {_VERSION}"),
    ("unlicense", _UNLICENSE),
    ("lgpl", _LGPL_3_PREAMBLE),
    ("gfdl", _GFDL_NOTICE),
    ("artistic", _ARTISTIC_PREAMBLE),
    ("all-rights-reserved", "[[Copyright <<holder:1-12>>]] All rights reserved."),
)
