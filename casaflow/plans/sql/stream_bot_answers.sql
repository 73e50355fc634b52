-- uses: answer_all_messages
SELECT * EXCLUDE (outcome) FROM answer_all_messages WHERE outcome = 'answered'
