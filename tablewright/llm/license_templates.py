"""Name and notice templates for common licenses, keyed by SPDX identifier."""

# Each entry lists short names first, then the opening of the license's standard notice.
LICENSE_TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 "
        "of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "LicenseRef-Proprietary": ("All rights reserved",),
    "MIT": (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
