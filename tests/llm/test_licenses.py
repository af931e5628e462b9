from tradefloor.llm.licenses import license_scan

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. ignored
Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution.
"""
NAMES = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission."""


def test_rules_go_from_specific_to_general(documents):
    texts = {
        1: "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words",
        2: "RELEASED under the MIT   License. This work is licensed under the GNU General Public License, version 3.",
        3: BSD + NAMES, 4: BSD, 5: None, 6: "", 7: "A driving licence is needed.", 8: "Licensed under CC BY-NC 4.0.\n" * 3, 9: NAMES,
        10: "word " * 50_000 + "\nThe MIT License\n",
    }
    rows = license_scan(documents([*texts.items(), (1, texts[1]), (None, texts[4])])).collect()
    found = {r.doc_id: (r.licences, r.unmatched) for r in rows}
    assert len(rows) == 12
    assert found == {
        1: (["Apache-2.0"], []), 2: (["MIT", "GPL-3.0-only"], []), 3: (["BSD-3-Clause"], []), 4: (["BSD-2-Clause"], []), 5: ([], []), 6: ([], []),
        7: ([], []), 8: (["CC-BY-NC-4.0"], []), 9: ([], ["bsd_names"]), 10: (["MIT"], []), None: (["BSD-2-Clause"], []),
    }
    assert license_scan(documents([])).collect() == []


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
CLAUSES = """Copyright (c) 2020, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

{} Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

{} Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

{} Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def test_usual_notices_are_found_in_every_layout(documents):
    reserved = ["all-rights-reserved"]
    notices = [
        (MIT, ["MIT"]), ("The MIT License (MIT)\n\nCopyright (c) 2020 Example\n\n" + MIT, ["MIT"]), ("MIT License\n" + MIT, ["MIT"]),
        (CLAUSES.format("1.", "2.", "3."), ["BSD-3-Clause", *reserved]), (CLAUSES.format("*", "*", "*"), ["BSD-3-Clause", *reserved]),
        (CLAUSES.format("(1)", "(2)", "(3)").replace("Example Inc. nor", "the University nor"), ["BSD-3-Clause", *reserved]),
        (GNU.format("program", ":", "General", ",", 3), ["GPL-3.0-or-later"]), (GNU.format("program", ";", "General", ";", 2), ["GPL-2.0-or-later"]),
        (GNU.format("library", ";", "Lesser General", ";", 2.1), ["LGPL-2.1-or-later"]), (GNU.format("program", ":", "Affero General", ",", 3), ["AGPL-3.0-or-later"]),
        (GNU.format("program", ":", "General", ",", 3).replace("This program", "Example"), ["GPL-3.0-or-later"]), (ISC, ["ISC"]), (MPL, ["MPL-2.0"]),
    ]
    lines = lambda text, mark: "".join(f"{mark}{line}".rstrip() + "\n" for line in text.splitlines())
    layouts = [lambda t: t, lambda t: lines(t, "    "), lambda t: f"/*\n{lines(t, ' * ')} */\nint x;\n", lambda t: lines(t, "# "), lambda t: lines(t, "// "), lambda t: t.replace("\n", "\r\n")]
    cases = {i: (layout(text), licences) for i, (text, licences, layout) in enumerate((t, n, x) for t, n in notices for x in layouts)}
    found = {r.doc_id: r.licences for r in license_scan(documents([(i, text) for i, (text, _) in cases.items()])).collect()}
    assert {i: (text, found[i]) for i, (text, licences) in cases.items() if found[i] != licences} == {}
