"""Licence notices in documents, by Dice coefficient over word bigrams.

A notice may be a text of its own or stand anywhere in one: wrapped over lines, behind comment marks,
inside a longer sentence. So any stretch of a text's words can match a template, of which there is a
small fixed list. The best stretch begins and ends with a bigram of the template; only the places of
those are looked at:

* A match holds at least the share t / (2 - t) of the template's bigrams. So of any larger rest of
  them it holds at least one, and of their words at least one. Texts without such a word are passed
  over, and so are templates of which a text holds fewer bigrams.
* From each remaining place, all stretches that can reach the coefficient t are compared.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Read as spaces: ASCII punctuation, typographic marks and white space.
MARKS = string.punctuation + "\n\t\r\f\v\u00a0\u2013\u2014\u2018\u2019\u201c\u201d\u2022\u2026\u00a9"

# Usual notices of common licences, short and in full.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions: The above copyright notice and this "
            "permission notice shall be included in all copies or substantial portions of the Software. THE "
            "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
            "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
            "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
            "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                 "2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version "
                 "3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Affero General Public License as published by the Free Software Foundation, either version "
                 "3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met: 1. Redistributions of source code "
                     "must retain the above copyright notice, this list of conditions and the following "
                     "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                     "this list of conditions and the following disclaimer in the documentation and/or other "
                     "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
                     "HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
                     "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE "
                     "ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
                     "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT "
                     "NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; "
                     "OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
                     "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
                     "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met: 1. Redistributions of source code "
                     "must retain the above copyright notice, this list of conditions and the following "
                     "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
                     "this list of conditions and the following disclaimer in the documentation and/or other "
                     "materials provided with the distribution. 3. Neither the name of the copyright holder nor "
                     "the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE "
                     "COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
                     "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
                     "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
                     "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
                     "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS "
                     "OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
                     "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
                     "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
                     "POSSIBILITY OF SUCH DAMAGE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
                "of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
]


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, template string")


def words_of(text: Column) -> Column:
    """Words in lower case, without punctuation."""
    return F.array_remove(F.split(F.translate(F.lower(text), MARKS, " " * len(MARKS)), " "), "")


def neighbours(words: Column) -> Column:
    """Every pair of neighbouring words, in order."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))


def telling_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which every match of a template holds at least one; long words, as these are rare."""
    words = set()
    for pairs in templates:
        longest = sorted((max(pair.split(" "), key=len) for pair in pairs), key=len, reverse=True)
        words.update(longest[: len(pairs) - math.ceil(len(pairs) * ratio) + 1])
    return sorted(words)


def _best_dice(start: Column, ahead: Column, size: Column, reach: Column) -> Column:
    """Highest coefficient of a stretch that begins at ``start`` and ends at one of the places ``ahead``.

    A bigram of the template counts once in a stretch, any other at every place.
    """
    def longer(state, place):
        near = place["at"] < start + reach
        known = state["known"] + (place["before"] < start).cast("int")
        seen = state["seen"] + 1
        length = place["at"] - start + 1 - (seen - known)
        return F.struct(known.alias("known"), seen.alias("seen"),
                        F.when(near, F.greatest(state["best"], 2 * known / (size + length))).otherwise(state["best"]).alias("best"))

    none = F.struct(F.lit(0).alias("known"), F.lit(0).alias("seen"), F.lit(0.0).alias("best"))
    return F.aggregate(ahead, none, longer, lambda state: state["best"])


def license_notices(docs: DataFrame, templates: DataFrame, min_dice: float = 0.8) -> DataFrame:
    """doc_id, licenses (sorted names), license and dice of the best match (null without one); a row per input row.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` needs ``license`` and ``template``. Ties go to
    the first name. Null and empty texts match nothing. Rows that repeat an id share its matches; rows
    without an id have none.
    """
    # Share of a template's bigrams in any match, from 2 * common / (a + b) >= t with common <= min(a, b).
    ratio = min_dice / (2 - min_dice)
    listed = [(r.license, r.pairs, list(dict.fromkeys(r.pairs))) for r in templates.select(
        "license", neighbours(words_of(F.col("template"))).alias("pairs")).where("size(pairs) > 0").collect()]
    telling = F.array(*map(F.lit, telling_words([wanted for _, _, wanted in listed], ratio))).cast("array<string>")
    reaches = [math.floor(len(pairs) / ratio + 1e-9) for _, pairs, _ in listed]
    known = docs.sparkSession.createDataFrame(
        [(i, name, len(wanted), math.ceil(len(wanted) * ratio - 1e-9), reach)
         for i, ((name, _, wanted), reach) in enumerate(zip(listed, reaches))],
        "template int, license string, size int, least int, reach int")
    pairs = docs.sparkSession.createDataFrame(
        [(i, k, pair) for i, (_, _, wanted) in enumerate(listed) for k, pair in enumerate(wanted)],
        "template int, number int, pair string")

    one = ["doc_id", "row", "template"]
    ahead = Window.partitionBy(*one).orderBy("at").rangeBetween(0, max(reaches, default=0))
    same = Window.partitionBy(*one, "number").orderBy("at")
    matches = (
        docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text").cast("string")).alias("words"))
        .where(F.arrays_overlap("words", telling))
        # The outer form keeps Spark from splitting every text a second time for a filter.
        .select("doc_id", "row", F.posexplode_outer(neighbours(F.col("words"))).alias("at", "pair"))
        .join(F.broadcast(pairs), "pair")
        .groupBy(*one).agg(F.collect_list(F.struct("at", "number")).alias("places"))
        .join(F.broadcast(known), "template")
        .where(F.size(F.array_distinct("places.number")) >= F.col("least"))
        .select(*one, "license", "size", "reach", F.inline("places"))
        .withColumn("before", F.lag("at", 1, -1).over(same))
        .withColumn("ahead", F.collect_list(F.struct("at", "before")).over(ahead))
        .select("doc_id", "license", _best_dice(F.col("at"), F.col("ahead"), F.col("size"), F.col("reach")).alias("dice"))
        .where(F.col("dice") >= min_dice)
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"),
                               F.min(F.struct((-F.col("dice")).alias("less"), "license")).alias("best"))
    )
    return docs.select("doc_id").join(matches, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.col("best.license").alias("license"), (-F.col("best.less")).alias("dice"))


def license_notices_report(spark, data_dir: str) -> DataFrame:
    """Licence notices in every row of the documents table."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"), default_templates(spark))
