"""Japanese templates for prompts, explanations and reports. `{name}` is a placeholder."""

REQUEST_LINE = (
    "- 馬番{gate} {horse_name}: 推定確率{percent}%、実際の着順{finish_position}着"
)
TABLE_LINE = (
    "| {gate} | {name} | {percent}% | {predicted} | {finish_position} | {actual} |"
)
LIST_LINE = "- {name}（推定確率 {percent}%、結果 {finish_position}着）"
EMPTY_LIST = "- なし"

# Format strings for the feature means of the top-ranked runners.
LEADER_MEANS = {
    "gate_number": "馬番 %.1f",
    "age": "年齢 %.1f歳",
    "distance_m": "距離 %.0fm",
    "carried_weight": "負担重量 %.1fkg",
    "avg_finish_last3": "近3走の着順 %.1f",
    "top3_rate_last5": "近5走の3着内率 %.2f",
}

REQUEST = """\
# 依頼
終了済みのレースについて、統計モデルの採点結果を解説してください。読者は機械学習の初心者です。
日本語で300〜600字にまとめ、結果の概要、高評価の背景、評価と着順のずれ、分析の限界の順に述べてください。

# 禁止事項
- 馬券の購入、賭け、オッズ、金額、利益についての助言は禁止です。
- 着順や確率を新たに予測することは禁止です。下の資料にある事実だけを使ってください。
- 原因を断定しないでください。将来の結果を保証する分析ではないことも書き添えてください。

# 資料1: レース
{race_date} {racecourse} 第{race_number}競走（{race_class_name}）
コース {surface} {distance}m / 馬場 {track_condition} / {field}頭立て

# 資料2: 評価の高い{listed_runners}頭
{runner_lines}

# 資料3: モデル
3着以内に入る確率を推定するロジスティック回帰です。
採点済みの全レースでの成績: ROC-AUC {roc_auc} / F1 {f1} / Recall {recall}
入力項目: {feature_names}"""

LOCAL_EXPLANATION = """\
### 1. 結果の概要

レース {race_id} の{runner_count}頭を、3着以内に入る推定確率の高い順に並べると、上位は次のとおりです。

{runner_list}

採点済みの全レースでの成績は Accuracy {accuracy}、Precision {precision}、Recall {recall}、\
F1 {f1}、ROC-AUC {roc_auc} でした。

### 2. 高評価の馬の傾向

評価上位{leader_count}頭の平均は「{leader_means}」、馬場状態は「{track_conditions}」でした。\
これは上位馬の特徴を並べたもので、因果関係を示すものではありません。\
モデルの入力は {feature_names} です。

### 3. 評価と着順のずれ

3着以内に入ったのに見逃した馬は{false_negatives}頭、3着以内と判定したのに届かなかった馬は\
{false_positives}頭でした。当日の体調や道中の展開は入力にないため、ずれの一因になり得ます。

### 4. この分析の限界

成績は採点済みの{evaluation_rows}行から求めました。全{source_rows}行の入力のうち{missing_cells}セルは欠けており、\
学習期間の中央値または最頻値で埋めています。対象期間が変われば数値も変わり、将来の結果は保証されません。

### 5. 次に試すこと

発走前に分かる項目を足す実験を行い、固定テストと時系列交差検証の両方で効果を確かめてください。\
推定確率が実際の頻度と合っているかの点検も有効です。
"""

MISS_REVIEW = """\
推定確率{threshold}%以上を高評価としています。

#### 高く評価したが4着以下だった馬

{high_but_missed}

#### 低く評価したが3着以内だった馬

{low_but_placed}

#### 入力に含まれない事情

モデルが見ているのは {feature_names} だけです。体調、ペース、騎手との相性などは反映されていません。

#### 追加を検討できる項目

競馬場別や馬場状態別の過去成績、馬と騎手の組み合わせの成績、過去の走破時計などが候補です。\
発走後に分かる値は入力に使えません。

#### 件数についての注意

全{source_rows}行のうち採点済みは{evaluation_rows}行、補完した入力は{missing_cells}セルです。\
一つのレースのずれだけでモデルの良し悪しは判断できません。
"""

REPORT = """\
# レース分析 {race_id}

{race_date} 開催、採点した出走馬は{runner_count}頭です。

## 出走馬の評価

| 馬番 | 馬名 | 3着内の推定確率 | 判定 | 着順 | 3着内 |
|--:|:--|--:|--:|--:|--:|
{prediction_table}

## 評価と着順のずれ

推定確率{threshold}%以上を高評価としています。

### 高く評価したが4着以下だった馬

{high_but_missed}

### 低く評価したが3着以内だった馬

{low_but_placed}

## 解説

{explanation}

解説の出どころ: {origin}

## 採点済み全レースでの成績

| 項目 | 値 |
|:--|--:|
| 元データの行数 | {source_rows} |
| 行数 | {evaluation_rows} |
| 入力の欠損セル数 | {missing_cells} |
| Accuracy | {accuracy} |
| Precision | {precision} |
| Recall | {recall} |
| F1 | {f1} |
| ROC-AUC | {roc_auc} |

## モデル

古い開催日で学習し、新しい開催日を採点したロジスティック回帰です。二つのクラスは同じ重みになるよう調整しています。\
欠けた入力は学習期間の中央値または最頻値で埋め、数値は標準化し、区分は指示変数に直しています。

入力項目: {feature_names}

識別子、名前、日付、着順など発走後に分かる値は入力に含みません。

## 読むときの注意

過去のレースの振り返りであり、将来の結果を保証しません。成績は対象期間によって変わるため、\
モデルや入力を変えるときは時系列交差検証でも確かめてください。
"""

SOURCE_LABELS = {"service": "外部の文章生成サービス", "local": "定型文"}
