"""Templates for the text of common licenses and their standard notices."""

from __future__ import annotations

from metricrank.llm.automata import Template

# License names alone. A match only shows that the license is mentioned.
LICENSE_NAME_TEMPLATES = (
    Template("gpl name", "gpl", "GNU General Public License"),
    Template("apache name", "apache", "Apache License"),
    Template("cc-by name", "cc-by", "CC BY"),
    Template("mit name", "mit", "MIT License"),
)

_COPYRIGHT = '<<beginOptional>>Copyright <<var;name="holder";words=20>><<endOptional>>'

_MIT = f"""<<beginOptional>><<beginOptional>>The<<endOptional>> MIT License<<endOptional>>
{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="authors">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""<<beginOptional>>ISC License<<endOptional>> {_COPYRIGHT} Permission to use, copy, modify,
and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_BULLET = '<<var;name="bullet";words=1>>'

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met: {_BULLET}
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET} Neither the <<var;name="names";words=20>> may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name="provider">> "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_APACHE = """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you
may not use this <<var;name="work";words=2>> except in compliance with the
License.<<endOptional>>"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one
at<<endOptional>>"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {variant} General Public License as published by the Free Software Foundation,
<<beginOptional>>either<<endOptional>> version {version}
<<beginOptional>>of the License<<endOptional>>
<<beginOptional>>or (at your option) any later version<<endOptional>>"""

_UNDER_TERMS_OF = "under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>"

_GNU_GRANT = (
    _UNDER_TERMS_OF + " GNU {variant} General Public License, version {version}"
)

# (label, variant, version) for each GNU license. The variant is the word before "General".
_GNU_LICENCES = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)

# Maps each Creative Commons license code to its full title.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# License texts and notices that grant or reserve rights.
LICENSE_NOTICE_TEMPLATES = (
    Template("mit text", "mit", _MIT),
    Template("mit grant", "mit", f"{_UNDER_TERMS_OF} MIT License"),
    Template("isc text", "isc", _ISC),
    Template(
        "bsd-2-clause text", "bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"
    ),
    Template(
        "bsd-3-clause text",
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("apache-2.0 notice", "apache-2.0", _APACHE),
    Template("mpl-2.0 notice", "mpl-2.0", _MPL),
    Template("unlicense notice", "unlicense", _UNLICENSE),
    Template(
        "rights reserved", "all-rights-reserved", f"{_COPYRIGHT} All rights reserved."
    ),
    *(
        Template(
            f"{label} {form}", label, markup.format(variant=variant, version=version)
        )
        for label, variant, version in _GNU_LICENCES
        for form, markup in (("notice", _GNU_NOTICE), ("grant", _GNU_GRANT))
    ),
    *(
        Template(f"cc-{code}-4.0 {form}", f"cc-{code}-4.0", f"{markup} 4.0")
        for code, title in _CREATIVE_COMMONS.items()
        for form, markup in (
            ("code", f"CC {code}"),
            ("title", f"Creative Commons {title}"),
        )
    ),
)
