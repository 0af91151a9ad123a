"""Languages written in different scripts; the sentences are made up for the test."""

from __future__ import annotations

from termrank.llm.language import CrossParser

SENTENCES = {
    "ar": ("ذهب الولد إلى المدرسة في الصباح ثم عاد إلى البيت مع أخته", "عاد الولد إلى البيت في الصباح"),
    "el": ("το παιδί πήγε στο σχολείο το πρωί και γύρισε στο σπίτι με την αδελφή του", "το παιδί γύρισε στο σπίτι το πρωί"),
    "en": ("the child went to school in the morning and came home with the sister", "the sister went home in the morning"),
    "he": ("הילד הלך לבית הספר בבוקר וחזר הביתה עם אחותו", "הילד חזר הביתה בבוקר"),
    "hi": ("बच्चा सुबह स्कूल गया और अपनी बहन के साथ घर लौटा", "बच्चा सुबह घर लौटा"),
    "ja": ("子供は朝学校へ行って、妹と一緒に家へ帰りました。今日は天気がいいです。", "今日は妹と学校へ行って帰りました。"),
    "ka": ("ბავშვი დილით სკოლაში წავიდა და დასთან ერთად სახლში დაბრუნდა", "ბავშვი დილით სახლში დაბრუნდა"),
    "ko": ("아이는 아침에 학교에 가서 여동생과 함께 집으로 돌아왔습니다", "아이는 아침에 집으로 돌아왔습니다"),
    "ru": ("ребёнок утром пошёл в школу и вернулся домой вместе с сестрой", "ребёнок утром вернулся домой"),
    "th": ("เด็กไปโรงเรียนตอนเช้าและกลับบ้านกับน้องสาว", "น้องสาวกลับบ้านตอนเช้า"),
    "zh": ("孩子早上去学校,然后和妹妹一起回家。今天天气很好。", "今天早上妹妹和孩子一起去学校。"),
}


def test_every_script_has_its_own_characters():
    parser = CrossParser(tuple((lang, sample) for lang, (sample, _) in SENTENCES.items()))
    for k in range(2):
        found, _ = parser.predict([pair[k] for pair in SENTENCES.values()])
        assert found == list(SENTENCES)
