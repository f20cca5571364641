SELECT response_id, pos, reject_reason FROM validated_elements
