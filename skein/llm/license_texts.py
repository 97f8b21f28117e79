"""Standard notices, titles, file headers and the words that grant each license, by SPDX identifier."""

from __future__ import annotations

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
               "as published by the Free Software Foundation, either version {version} of the License, or (at your "
               "option) any later version.")
_GNU_TITLE = ("GNU {name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to "
              "copy and distribute verbatim copies of this license document, but changing it is not allowed.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.")
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"

TEXTS = (
    ("AGPL-3.0-or-later", _GNU_HEADER.format(name=_AGPL, version="3")),
    ("GPL-2.0-or-later", _GNU_HEADER.format(name=_GPL, version="2")),
    ("GPL-3.0-or-later", _GNU_HEADER.format(name=_GPL, version="3")),
    ("LGPL-2.1-or-later", _GNU_HEADER.format(name=_LGPL, version="2.1")),
    ("LGPL-3.0-or-later", _GNU_HEADER.format(name=_LGPL, version="3")),
    ("AGPL-3.0-only", _GNU_TITLE.format(name=_AGPL, version="3", date="19 November 2007")),
    ("GPL-2.0-only", _GNU_TITLE.format(name=_GPL, version="2", date="June 1991")),
    ("GPL-3.0-only", _GNU_TITLE.format(name=_GPL, version="3", date="29 June 2007")),
    ("LGPL-2.1-only", _GNU_TITLE.format(name=_LGPL, version="2.1", date="February 1999")),
    ("LGPL-3.0-only", _GNU_TITLE.format(name=_LGPL, version="3", date="29 June 2007")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to "
                            "endorse or promote products derived from this software without specific prior written permission."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
)

# Further wordings of short notices.
OTHER_NOTICES = (
    ("GPL-2.0-only", "Licensed under the GNU GPL v2."),
    ("GPL-3.0-only", "Licensed under the GNU GPL v3."),
    ("LGPL-3.0-only", "Licensed under the GNU LGPL v3."),
    ("AGPL-3.0-only", "Licensed under the GNU AGPL v3."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)

# Licenses that tags of the form "SPDX-License-Identifier: ..." may name.
TAGGED = ("AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0",
          "CC0-1.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
          "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0", "MPL-2.0", "Unlicense")

# Titles, which count only on a line of their own.
TITLES = (("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"),
          ("MIT", "MIT License"), ("MIT", "The MIT License"))
