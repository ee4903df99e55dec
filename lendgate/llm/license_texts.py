"""Names and standard notices of common licences, as published by their stewards."""

# A name matches wherever its words appear consecutively.
LICENSE_NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {0} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version. This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the GNU {0} for more details."""

_GNU_LICENSES = {
    "gpl": "General Public License",
    "lgpl": "Lesser General Public License",
    "agpl": "Affero General Public License",
}

_CREATIVE_COMMONS = {
    "cc-by": ("BY 4.0", "Attribution 4.0"),
    "cc-by-sa": ("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": ("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc": ("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-sa": ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}

# A notice matches when most of its words appear in order, allowing for insertions and omissions.
LICENSE_NOTICES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at ... Unless
        required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
        or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((label, _GNU_NOTICE.format(name)) for label, name in _GNU_LICENSES.items()),
    *((label, f"GNU {name}") for label, name in _GNU_LICENSES.items()),
    *(
        (label, f"CC {short_name}")
        for label, (short_name, _) in _CREATIVE_COMMONS.items()
    ),
    *(
        (label, f"Creative Commons {full_name}")
        for label, (_, full_name) in _CREATIVE_COMMONS.items()
    ),
    ("cc0", "CC0 1.0"),
    *(
        (label, f"SPDX-License-Identifier: {label}")
        for label in ("mit", "apache", "bsd", "isc", "mpl", "unlicense", *_GNU_LICENSES)
    ),
    ("all-rights-reserved", "All rights reserved."),
)
