"""Templates for the license scan: fixed phrases and the standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a license. Phrases must match word for word."""

    label: str
    text: str
    is_phrase: bool = False


BASE_PHRASES = (
    Template("mit", "under the MIT license", True),
    Template("apache-2", "Apache License, Version 2", True),
    Template("cc-by-nc", "CC BY-NC", True),
)

FURTHER_PHRASES = (
    Template("gpl-2", "GNU General Public License, version 2", True),
    Template("gpl-3", "GNU General Public License, version 3", True),
    Template("cc-by-sa", "CC BY-SA", True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", True),
    Template("mit", "SPDX-License-Identifier: MIT", True),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0", True),
    Template("all-rights-reserved", "All rights reserved", True),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    Template("gpl-2", _GNU_NOTICE.format("General", 2)),
    Template("gpl-3", _GNU_NOTICE.format("General", 3)),
    Template("lgpl-2.1", _GNU_NOTICE.format("Lesser General", 2.1)),
    Template("lgpl-3", _GNU_NOTICE.format("Lesser General", 3)),
    Template("agpl-3", _GNU_NOTICE.format("Affero General", 3)),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = BASE_PHRASES + FURTHER_PHRASES + NOTICES
