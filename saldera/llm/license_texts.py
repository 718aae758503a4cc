"""Templates for common licenses and their standard notices, in the markup of :mod:`saldera.llm.templates`."""

# (label, name) pairs for licenses that are reported whenever their name is mentioned.
LICENSE_NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_COPYRIGHT = '<<beginOptional>>Copyright <<var;name="holder">><<endOptional>>'
_GRANTED = '<<var;name="verb";match="licensed|released|distributed|available|published">> under'
_ARTICLE = (
    '<<beginOptional>>the terms of<<endOptional>> <<var;name="article";match="the|a|">>'
)
_VERSION = """<<beginOptional>><<var;name="word";match="version|v|">> <<var;name="major";match="1|2|3|4">>
<<var;name="minor";match="0|1|5|">><<endOptional>>"""

_MIT = f"""<<beginOptional>>MIT License<<endOptional>> {_COPYRIGHT} Permission is hereby granted, free of charge, to
any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions: The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions
of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
<<var;name="spelling";match="NONINFRINGEMENT|NON INFRINGEMENT">>. IN NO EVENT SHALL <<var;name="holder">> BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""<<beginOptional>>ISC License<<endOptional>> {_COPYRIGHT} Permission to use, copy, modify,
and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND <<var;name="holder">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name="holder">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of
source code must retain the above copyright notice, this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """<<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder">> may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name="holder">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<var;name="holder">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS
OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = f"""{_COPYRIGHT} {_GRANTED} the Apache License, Version 2.0
<<beginOptional>>(the "License"); you may not use this file except in compliance with the License.
<<beginOptional>>You may obtain a copy of the License at <<var;name="address">>
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.<<endOptional>><<endOptional>>"""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one at
<<var;name="scheme";match="http|https">>://mozilla.org/MPL/2.0/.<<endOptional>>"""

# Map each GNU license to its distinguishing word, and each Creative Commons license to its short and long names.
_GNU_KINDS = {
    "gpl": "",
    "lgpl": '<<var;name="kind";match="Lesser|Library">>',
    "agpl": "Affero",
}
_COMMONS_KINDS = {
    "cc-by": "CC BY|Creative Commons Attribution",
    "cc-by-sa": "CC BY SA|Creative Commons Attribution ShareAlike",
    "cc-by-nd": "CC BY ND|Creative Commons Attribution NoDerivatives",
    "cc-by-nc": "CC BY NC|Creative Commons Attribution NonCommercial",
    "cc-by-nc-sa": "CC BY NC SA|Creative Commons Attribution NonCommercial ShareAlike",
    "cc-by-nc-nd": "CC BY NC ND|Creative Commons Attribution NonCommercial NoDerivatives",
}
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License as published by the Free Software Foundation<<beginOptional>>, either version <<var;name="version">> of
the License, or (at your option) any later version.<<endOptional>>"""
_COMMONS_VERSION = '<<var;name="version";match="1 0|2 0|2 5|3 0|4 0">> <<beginOptional>>International<<endOptional>>'

LICENSE_TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANTED} {_ARTICLE} MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache", _APACHE_NOTICE),
    ("mpl", _MPL_NOTICE),
    *((label, _GNU_NOTICE.format(kind=kind)) for label, kind in _GNU_KINDS.items()),
    *(
        (label, f"{_GRANTED} {_ARTICLE} GNU {kind} General Public License {_VERSION}")
        for label, kind in _GNU_KINDS.items()
    ),
    *(
        (
            label,
            f'{_GRANTED} {_ARTICLE} <<var;name="name";match="{names}">> {_COMMONS_VERSION}',
        )
        for label, names in _COMMONS_KINDS.items()
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)
