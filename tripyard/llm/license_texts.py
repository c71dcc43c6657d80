"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies the license ``label``. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# The names of the four most common license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# The names of other licenses and of variants that restrict use.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("gfdl", "GNU Free Documentation License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("epl", "Eclipse Public License", exact=True),
    Template("cc-by", "Creative Commons Attribution", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)

# The opening sentences of each license's standard notice.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ),
    Template(
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "agpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
