"""Text templates for detecting common license names and notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template that identifies the license ``label`` when it matches with a score of at least ``min_score``."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


# Names of the three most common license families, which require an exact match.
FAMILY_NAMES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

# Other short license names and rights statements, which also require an exact match.
OTHER_NAMES = (
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("bsd-name", "bsd", "BSD License"),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenseTemplate("rights-reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(f"cc-{terms}-{version}", f"cc-{terms}", f"CC {terms} {version}")
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("3.0", "4.0")
    ),
)

# Opening sentences of standard license notices, fuzzy-matched because they are often lightly edited.
NOTICES = (
    LicenseTemplate(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        0.75,
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.75,
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        0.75,
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
        0.75,
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.75,
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        0.75,
    ),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        0.75,
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
